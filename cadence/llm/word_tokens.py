"""Token ids of texts by a tokenizer that drops white space, with each distinct word encoded once.

Nothing such a tokenizer does reaches across white space, nor across the border of a letter, a digit
and a plain punctuation mark.  Texts are therefore cut there, and a worker process keeps the ids of
the pieces it has met.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import pieces, rows, small_batches
from cadence.llm.byte_bpe import take_runs
from cadence.llm.texthash import SPACE, mix, prefix_sums, range_hash, text_groups

KEPT_WORDS = 2_000_000
BORDER = "\x01"  # put between words that are encoded together; it is a token of its own

# Letters, digits and the punctuation marks that start no contraction and are in no special token.
KIND = np.zeros(256, np.uint8)
KIND[[*range(65, 91), *range(97, 123)]] = 1
KIND[48:58] = 2
KIND[list(b'!"#$%&()*+,-./:;=?@[]^_`{}~\\')] = 3


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in a run of texts."""
    inside, kind = ~SPACE[data], KIND[data]
    border = np.zeros(len(data) + 1, bool)
    border[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) | (kind[1:] == 2) & (kind[:-1] == 2)
    border[1:-1] |= inside[1:] != inside[:-1]
    border[offsets] = True
    starts = np.flatnonzero(border[:-1] & inside)
    edges = np.flatnonzero(border)
    return starts, edges[np.searchsorted(edges, starts, "right")]


class WordTokens:
    """Ids of words by a tokenizer's definition (JSON text), remembered by the words' hashes."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.border = self.tokenizer.encode(BORDER, add_special_tokens=False).ids
        if len(self.border) != 1 or self.tokenizer.encode(f" a  {BORDER} b", add_special_tokens=False).ids != [
                x for part in ("a", BORDER, "b") for x in self.tokenizer.encode(part, add_special_tokens=False).ids]:
            raise ValueError("the tokenizer must drop white space")
        self._forget()

    def _forget(self) -> None:
        self.known, self.begin, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        lists = [self.tokenizer.encode(w, add_special_tokens=False).ids if BORDER in w else None for w in words]
        together = [w for w, own in zip(words, lists) if own is None]
        joined = [f" {BORDER} ".join(together[at:at + 100]) for at in range(0, len(together), 100)]
        found = [np.array([*x.ids, self.border[0]], np.int32) for x in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        flat = np.concatenate([np.zeros(0, np.int32), *found])
        ends = np.flatnonzero(flat == self.border[0])
        if len(together) == len(words):
            return flat[flat != self.border[0]], np.diff(ends, prepend=-1) - 1
        parts = iter(np.split(flat, ends + 1))
        lists = [next(parts)[:-1] if own is None else np.array(own, np.int32) for own in lists]
        return np.concatenate(lists), np.array([len(x) for x in lists], np.int64)

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text of a column; none for a null."""
        values, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, data, offsets in text_groups(texts):
            starts, ends = _word_starts(data, offsets)
            key = mix(range_hash(prefix_sums(data), starts, ends) + mix((ends - starts).astype(np.uint64)))
            distinct, sample, which = np.unique(key, return_index=True, return_inverse=True)
            place = np.searchsorted(self.known, distinct)
            new = np.append(self.known, 0)[place] != distinct
            new[place == len(self.known)] = True
            if new.any():
                if len(self.known) > KEPT_WORDS:
                    self._forget()
                    place, new = np.zeros(len(distinct), np.int64), np.ones(len(distinct), bool)
                raw = data.tobytes()
                ids, sizes = self.encode([raw[a:b].decode() for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())])
                self.begin = np.insert(self.begin, place[new], np.cumsum(sizes) - sizes + len(self.ids))
                self.sizes = np.insert(self.sizes, place[new], sizes)
                self.known = np.insert(self.known, place[new], distinct[new])
                self.ids = np.concatenate([self.ids, ids])
                place = np.searchsorted(self.known, distinct)
            own = place[which]
            sizes = self.sizes[own]
            values.append(take_runs(self.ids, self.begin[own], sizes))
            total = np.concatenate([[0], np.cumsum(sizes)])
            counts.append(np.diff(total[np.searchsorted(starts, offsets)]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), pa.array(np.concatenate(values)))


@lru_cache(maxsize=2)
def _coder(definition: str) -> WordTokens:
    return WordTokens(definition)


def encode_words(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int | None = None) -> DataFrame:
    """The id column and ``token_ids`` (array of int) of every whole text, closed by ``end_id`` if given.

    ``tokenizer_path`` is a tokenizer's JSON file; it must be one that drops white space.  A null text
    counts as empty.  Other columns of ``docs`` are ignored.
    """
    small_batches(docs.sparkSession)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    closing = [] if end_id is None else [end_id]

    def encode(batches):
        for batch in pieces(batches):
            yield rows(id=batch.column(0), token_ids=_coder(definition).encode_column(batch.column(1)))

    kind = docs.schema[id_col].dataType.simpleString()
    coded = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, f"id {kind}, token_ids array<int>")
    return coded.select(F.col("id").alias(id_col), F.concat("token_ids", F.lit(closing).cast("array<int>")).alias("token_ids"))
