"""Packing of training examples into fixed-length sequences under several limits at once.

This is vector bin packing.  An example has a size in three dimensions: tokens, segments (one) and
tokens that bear loss.  A sequence has a limit in each.  It is filled by the dot-product heuristic:
next comes the example whose size, in shares of the limits, has the largest dot product with the room
that is left, so that scarce room decides.  When no whole example fits any more, one is cut.

Every task packs its own rows as they come in, from a pool of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import rows

POOL = 512


class Packer:
    """A pool of examples and the sequences made from them."""

    def __init__(self, limits: tuple[int, int, int], cut: bool):
        self.limits, self.cut = limits, cut
        # by example: its number, tokens placed so far, and tokens and loss-bearing tokens that are left
        self.row, self.start, self.tokens, self.bearing = (np.zeros(0, np.int64) for _ in range(4))
        self.loss: dict[int, np.ndarray] = {}  # running count of loss-bearing tokens, of examples where not all are

    def add(self, row: np.ndarray, tokens: np.ndarray, loss: dict[int, np.ndarray]) -> None:
        """Take examples of at least one token into the pool."""
        self.loss |= loss
        bearing = tokens.copy()
        for i in np.flatnonzero(np.isin(row, list(loss))).tolist() if loss else ():
            bearing[i] = loss[int(row[i])][-1]
        self.row, self.start = np.append(self.row, row), np.append(self.start, np.zeros_like(row))
        self.tokens, self.bearing = np.append(self.tokens, tokens), np.append(self.bearing, bearing)

    def _part(self, weight: np.ndarray, tokens: int, loss: int) -> tuple[int, int]:
        """The weightiest example of which any tokens fit, and how many do."""
        weight = np.where(self.tokens > 0, weight, -1.0)
        if not loss:  # only examples with tokens that bear none can still go on
            weight[~np.isin(self.row, list(self.loss))] = -1.0
        while (at := int(np.argmax(weight))) >= 0 and weight[at] >= 0:
            counts, start = self.loss.get(int(self.row[at])), int(self.start[at])
            n = loss if counts is None else int(np.searchsorted(counts, counts[start] + loss, "right")) - 1 - start
            if n > 0:
                return at, min(n, tokens, int(self.tokens[at]))
            weight[at] = -1.0
        return -1, 0

    def sequence(self, length: int) -> list[tuple[int, int, int]]:
        """Fill one sequence of at most ``length`` tokens: example, first token and number of tokens of each piece."""
        tokens, segments, loss, pieces = length, self.limits[1], self.limits[2], []
        while tokens and segments:
            # the share in segments is the same for all, so it doesn't change the order
            weight = self.tokens * (tokens / self.limits[0] ** 2) + self.bearing * (loss / self.limits[2] ** 2)
            whole = np.where((self.tokens <= tokens) & (self.bearing <= loss) & (self.tokens > 0), weight, -1.0)
            at = int(np.argmax(whole))
            n = int(self.tokens[at])
            if whole[at] < 0:
                # an example above the limits has to be cut in any case
                at, n = self._part(weight, tokens, loss) if self.cut or not pieces else (-1, 0)
                if at < 0:
                    break
            row, start = int(self.row[at]), int(self.start[at])
            counts = self.loss.get(row)
            bearing = n if counts is None else int(counts[start + n] - counts[start])
            pieces.append((row, start, n))
            tokens, segments, loss = tokens - n, segments - 1, loss - bearing
            self.start[at] += n
            self.tokens[at] -= n
            self.bearing[at] -= bearing
            if not self.tokens.any():
                break
        left = self.tokens > 0
        for row in self.row[~left].tolist() if self.loss else ():
            self.loss.pop(row, None)
        self.row, self.start, self.tokens, self.bearing = (x[left] for x in (self.row, self.start, self.tokens, self.bearing))
        return pieces

    def rest(self) -> list[list[tuple[int, int, int]]]:
        """Empty the pool; with cutting, what can't fill a sequence goes into ones of power-of-two lengths."""
        out, length = [], self.limits[0]
        while len(self.row):
            if self.cut:
                length = min(length, 1 << int(self.tokens.sum()).bit_length() - 1)
            out.append(self.sequence(length))
        return out


def pack_examples(examples: DataFrame, capacity: int = 2048, segments: int = 256, loss_tokens: int | None = None, cut: bool = True,
                  id_col: str = "doc_id", tokens_col: str = "token_ids", loss_col: str | None = None) -> DataFrame:
    """Pack tokenised examples into sequences of at most ``capacity`` tokens.

    A sequence also holds at most ``segments`` pieces and ``loss_tokens`` loss-bearing tokens (no limit if
    null).  ``loss_col`` marks each token that bears loss (array of boolean, as long as the tokens);
    without it, or where it is null, all do.  With ``cut`` an example may be split to fill a sequence,
    and the few sequences that a task can't fill get power-of-two lengths, so they need no padding in
    buckets of such lengths; without it, only examples above a limit are split.

    Returns a row per piece: the id, ``start`` (the example's tokens before it), ``length``, ``tokens``
    (binary: its ids as little-endian 32-bit numbers), ``example_tokens``, ``sequence_id`` and ``offset``
    (its place in the sequence, gapless from 0).  Null or empty examples have no piece.  Ids may repeat
    or be null; other columns are ignored.
    """
    if min(capacity, segments, 1 if loss_tokens is None else loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    limits = capacity, segments, capacity if loss_tokens is None else loss_tokens

    def pack(batches):
        packer, made = Packer(limits, cut), TaskContext.get().partitionId() << 33
        held: dict[int, tuple] = {}  # by example: id, ids as bytes, tokens, tokens not placed yet
        number = 0

        def placed(sequences):
            nonlocal made
            out = []
            for sequence in filter(None, sequences):
                offset = 0
                for row, start, n in sequence:
                    key, ids, size, left = held.pop(row)
                    if left > n:
                        held[row] = key, ids, size, left - n
                    out.append((key, start, n, ids[4 * start:4 * (start + n)], size, made, offset))
                    offset += n
                made += 1
            columns = list(zip(*out)) or [()] * 7
            kinds = id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for first in range(0, len(batch), POOL):
                part = batch.slice(first, POOL)
                sizes = part.column(1).value_lengths().fill_null(0).to_numpy()
                flat = part.column(1).flatten().to_numpy().astype("<u4").tobytes()
                ends, keys, loss = np.cumsum(sizes) * 4, part.column(0).to_pylist(), {}
                for i in np.flatnonzero(sizes).tolist():
                    held[number + i] = keys[i], flat[ends[i] - 4 * sizes[i]:ends[i]], int(sizes[i]), int(sizes[i])
                    marks = part.column(2)[i].values
                    if marks is not None:
                        bears = marks.fill_null(False).to_numpy(zero_copy_only=False)
                        if len(bears) != sizes[i]:
                            raise ValueError("an example has more or fewer loss marks than tokens")
                        loss[number + i] = np.concatenate([[0], np.cumsum(bears)])
                some = np.flatnonzero(sizes)
                packer.add(number + some, sizes[some], loss)
                number += len(part)
                sequences = []
                while len(packer.row) > POOL // 2 and packer.tokens.sum() >= capacity:
                    sequences.append(packer.sequence(capacity))
                yield placed(sequences)
        if id_type is not None:
            yield placed(packer.rest())

    names = ["id", "start", "length", "tokens", "example_tokens", "sequence_id", "offset"]
    kind = examples.schema[id_col].dataType.simpleString()
    marks = F.col(loss_col) if loss_col else F.lit(None).cast("array<boolean>")
    return (examples.select(F.col(id_col).alias("id"), F.col(tokens_col).cast("array<int>").alias("ids"), marks.alias("loss"))
            .mapInArrow(pack, f"id {kind}, start long, length long, tokens binary, example_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
