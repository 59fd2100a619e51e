"""Byte-level BPE encoding and decoding through a sentencepiece model built from a rank file.

A rank file lists byte strings in the order in which merges made them.  The model is written
out directly from it: each byte becomes a character of its own, each entry a piece whose score
is its negative rank, and normalisation is the identity.  Merging the best-scored neighbours is
then the same as merging the lowest rank, so ids equal ranks and no training takes place.
"""

from __future__ import annotations

import base64
import struct
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cadence.llm.batches import with_columns
from cadence.llm.texthash import mix, prefix_sums, range_hash, text_groups

# How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIRST_CHARACTER = 0x100  # byte b is written as the character FIRST_CHARACTER + b
NORMAL, UNKNOWN, BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), by rank."""
    pairs = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: a length-delimited value, a float or a varint."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def _spell(token: bytes) -> str:
    return "".join(chr(FIRST_CHARACTER + b) for b in token)


def model_proto(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model with the tokens at their ranks and one unknown piece after them."""
    pieces = [_field(1, _field(1, _spell(t).encode()) + _field(2, float(-rank)) + _field(3, NORMAL))
              for rank, t in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, UNKNOWN)))
    trainer = _field(3, BPE) + _field(40, len(tokens))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


def take_runs(values: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[begin:begin + size]``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + sizes, sizes)]


class ByteBpe:
    """Encodes texts to ids and back.

    Texts are first cut at single spaces between two other characters, which no split pattern of
    this kind joins, and equal stretches between cuts are encoded once per group of texts.
    """

    def __init__(self, tokens: tuple[bytes, ...], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.split = regex.compile(pattern).findall
        self.spelling = {b: FIRST_CHARACTER + b for b in range(256)}
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.sizes) - self.sizes

    @cached_property
    def model(self):
        """The merging model; decoding does without it."""
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=model_proto(list(self.tokens)))

    def encode(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches and their number in each; every match of the split pattern is merged by itself."""
        texts = b"\xff".join(stretches).decode("utf-8", "surrogateescape").split("\udcff")
        words = [[t] if t.isalpha() or t[:1] == " " and t[1:].isalpha() else self.split(t) for t in texts]
        spelled = b"\xff".join([w.encode() for found in words for w in found]).decode("latin-1")
        ids = self.model.encode(spelled.translate(self.spelling).split(chr(FIRST_CHARACTER + 255)), num_threads=1)
        per_word = np.fromiter(map(len, ids), np.int64, len(ids))
        total = np.concatenate([[0], np.cumsum(per_word)])
        last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        return np.fromiter(chain.from_iterable(ids), np.int32, total[-1]), np.diff(total[last], prepend=0)

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text of a column; none for a null."""
        values, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, data, offsets in text_groups(texts):
            starts = _cuts(data, offsets)
            ends = np.append(starts[1:], len(data))[:len(starts)]
            key = mix(range_hash(prefix_sums(data), starts, ends)) + (ends - starts).astype(np.uint64)
            _, sample, which = np.unique(key, return_index=True, return_inverse=True)
            raw = data.tobytes()
            each = np.zeros(0, np.int64)
            if len(sample):
                ids, sizes = self.encode([raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())])
                each = sizes[which]
                values.append(take_runs(ids, (np.cumsum(sizes) - sizes)[which], each))
            total = np.concatenate([[0], np.cumsum(each)])
            counts.append(np.diff(total[np.searchsorted(starts, offsets)]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), pa.array(np.concatenate(values)))

    def decode_column(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each row of ids stands for; none for a null."""
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        tokens, out, done = ids.flatten().to_numpy(), [], 0
        if len(tokens) and not 0 <= tokens.min() <= tokens.max() < len(self.sizes):
            raise ValueError("an id is outside the vocabulary")
        for end in ends.tolist():
            own = tokens[done:end]
            out.append(take_runs(self.bytes, self.begin[own], self.sizes[own]).tobytes())
            done = end
        return pa.array(out, pa.binary())


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the stretches of a run of texts: text starts, and spaces that stand alone.

    A space stands alone if neither neighbour can belong to white space: before it a visible
    ASCII character or a two-byte letter, after it no lead byte of other white space.
    """
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[(spaces > 1) & (spaces < len(data) - 1)]
    before, lead, after = data[spaces - 1], data[spaces - 2], data[spaces + 1]
    alone = ((before > 32) & (before < 127) | (before > 127) & (lead > 0xC2) & (lead < 0xE0)) \
        & (after > 32) & ~np.isin(after, (0x7F, 0xC2, 0xE1, 0xE2, 0xE3))
    start = np.zeros(len(data) + 1, bool)
    start[spaces[alone]] = True
    start[offsets] = True
    return np.flatnonzero(start[:-1])


@lru_cache(maxsize=2)
def _coder(tokens: tuple[bytes, ...], pattern: str) -> ByteBpe:
    return ByteBpe(tokens, pattern)


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` (array of int; replaces a column of that name): the ids of the whole text.

    A null or empty text has no ids.  Strings that look like special tokens are ordinary text.
    """
    tokens = tuple(read_ranks(ranks_path))

    return with_columns(docs, text_col, {"token_ids": "array<int>"}, lambda texts: [_coder(tokens, pattern).encode_column(texts)])


def decode_tokens(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded`` (binary; replaces a column of that name): the bytes that the ids stand for.

    Null ids give no bytes.  An id outside the vocabulary is an error.
    """
    tokens = tuple(read_ranks(ranks_path))

    return with_columns(docs, ids_col, {"decoded": "binary"}, lambda ids: [_coder(tokens, pattern).decode_column(ids)])
