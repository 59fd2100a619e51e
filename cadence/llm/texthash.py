"""Vectorised hashing of the words and byte ranges of Arrow string columns.

Small numpy helpers used inside Spark tasks.  A word is a run of bytes other than space and
the control characters 9 to 13.  The hash of a byte range is a sum of byte codes times powers
of an odd base (modulo 2**64), so it follows from two running sums at any position; a final
mix spreads the bits.  Texts are handled in groups that lie next to each other in the column,
which keeps the number of numpy calls independent of the number of short texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)
GROUP_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; the table grows by doubling and is kept per process."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    if len(known) <= 2 * GROUP_BYTES:
        _powers[base] = known
    return known[:n]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values; different salts give unrelated results."""
    x = x + np.uint64((salt * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``limit`` bytes (a longer text is alone).

    Yields the first row's index, the UTF-8 bytes of the run, and each row's offsets in them.
    A null is an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums that :func:`range_hash` turns into the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``, equal for equal bytes at any position."""
    return (sums[end] - sums[start]) * powers(INVERSE, len(sums))[start]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, and the index of each text's first word."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    edge = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    inside = ~SPACE[data]
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    before[edge] = False
    after[edge - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return mix(range_hash(prefix_sums(data), starts, ends)), np.searchsorted(starts, offsets)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive values (order counts)."""
    runs = hashes[:max(0, len(hashes) - width + 1)]
    for i in range(1, width):
        runs = runs * np.uint64(BASE) + hashes[i:len(hashes) - width + 1 + i]
    return mix(runs, width)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``words`` words, in lower case.

    A text with fewer words is one run; a text without words (or a null) has none.
    """
    for _, data, offsets in text_groups(column):
        hashes, first = word_hashes(LOWER[data], offsets)
        runs = run_hashes(hashes, words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                own = np.sort(runs[a:b - words + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                yield run_hashes(hashes[a:b], b - a) if b > a else hashes[:0]
