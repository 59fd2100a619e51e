"""Quality rules for documents, run as a short-circuit cascade.

Counts that describe a text are made for every document.  The rules that need more work run
one after another, each only on documents that all earlier ones passed.  Their order comes from
a sample: rules that reject most per second of work go first.  The order changes the time the
cascade takes, never its verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import pieces, rows, with_columns
from cadence.llm.texthash import SPACE, mix, prefix_sums, range_hash, run_hashes, text_groups, word_hashes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_letters = regex.compile(r"\p{L}").search
_capitals = regex.compile(r"(?<!\S)[^\s\p{Ll}]*\p{Lu}[^\s\p{Ll}]*\p{Lu}[^\s\p{Ll}]*(?!\S)").findall
_shouts = regex.compile(r"!(?=\s|$)").findall
_stutters = regex.compile(r"(?<!\S)(\S+)(?=\s+\1(?!\S))").findall


def _mostly(share: float, find: Callable[[str], list]) -> Callable[[str, dict], bool]:
    return lambda text, counts: len(find(text)) > share * counts["n_words"]


# Each rule tells whether to reject a text, given its counts.
RULES: dict[str, Callable[[str, dict], bool]] = {
    "symbols": lambda text, counts: counts["n_symbols"] > 0.25 * counts["n_words"],
    "repeated_lines": lambda text, counts: counts["n_dup_lines"] > 0.5 * (text.count("\n") + 1),
    "word_length": lambda text, counts: counts["word_chars"] < 2 * counts["n_words"],
    "capitals": _mostly(0.5, _capitals),
    "shouting": _mostly(0.5, _shouts),
    "stutter": _mostly(0.3, _stutters),
    "few_letters": lambda text, counts: sum(_letters(w) is not None for w in text.split()) < 0.3 * counts["n_words"],
}


def _first_seen(values: np.ndarray) -> np.ndarray:
    """Marks the first of each distinct value."""
    first = np.zeros(len(values), bool)
    first[np.unique(values, return_index=True)[1]] = True
    return first


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for every text of a column; all 0 for a null."""
    out = np.zeros((len(COUNTS), len(column)), np.int64)
    for at, data, offsets in text_groups(column):
        if not len(data):
            continue
        hashes, first = word_hashes(data, offsets)
        runs = run_hashes(hashes, WINDOW)
        sums = prefix_sums(data)
        shown = np.concatenate([[0], np.cumsum(~SPACE[data] & (data & 0xC0 != 0x80))])
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
        worded = np.concatenate([[0], np.cumsum(~SPACE[data])])
        breaks = np.flatnonzero(data == 10)
        rows_of = slice(at, at + len(offsets) - 1)
        out[0, rows_of] = np.diff(first)
        out[1, rows_of] = np.diff(shown[offsets])
        out[2, rows_of] = np.diff(symbols[offsets])
        cuts = np.searchsorted(breaks, offsets)
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if cuts[i + 1] > cuts[i]:
                own = breaks[cuts[i]:cuts[i + 1]]
                start, end = np.append(offsets[i], own + 1), np.append(own, offsets[i + 1])
                lines = mix(range_hash(sums, start, end)) + (end - start).astype(np.uint64)
                out[3, at + i] = (~_first_seen(lines) & (worded[end] > worded[start])).sum()
            if b - a > WINDOW:
                _, which, seen = np.unique(runs[a:b - WINDOW + 1], return_inverse=True, return_counts=True)
                again = np.flatnonzero(seen[which] > 1)
                if len(again):
                    covered = np.zeros(b - a + 1, np.int64)
                    np.add.at(covered, again, 1)
                    np.add.at(covered, again + WINDOW, -1)
                    out[4, at + i] = (np.cumsum(covered) > 0).sum()
    return dict(zip(COUNTS, out))


def _base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def _passing(column: pa.Array, counts: dict[str, np.ndarray]) -> list[tuple[int, str, dict]]:
    """Texts for the cascade: those that the base limits leave."""
    return [(i, column[i].as_py(), {c: int(v[i]) for c, v in counts.items()})
            for i in np.flatnonzero(~_base_failed(counts)).tolist()]


def rule_order(docs: DataFrame, text_col: str = "text", fraction: float = 0.01, seed: int = 7) -> list[str]:
    """Rule names by rejections per second of work, measured where the data is on a sample.

    Only one row per rule comes back.  With an empty sample the order is that of ``RULES``.
    """
    def measure(batches):
        for batch in pieces(batches):
            texts = _passing(batch.column(0), text_counts(batch.column(0)))
            for name, rejects in RULES.items():
                began = time.perf_counter()
                rejected = sum(rejects(text, counts) for _, text, counts in texts)
                yield rows(name=pa.array([name]), rejected=pa.array([rejected], pa.int64()),
                           seconds=pa.array([time.perf_counter() - began]))

    found = (docs.select(text_col).sample(fraction, seed).mapInArrow(measure, "name string, rejected long, seconds double")
             .groupBy("name").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect())
    gain = {r["name"]: r["rejected"] / max(r["seconds"], 1e-9) for r in found}
    return sorted(RULES, key=lambda name: -gain.get(name, 0.0))


def apply_quality_rules(docs: DataFrame, text_col: str = "text", sample_fraction: float = 0.01) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to every row (columns of these names are replaced).

    Words are runs of bytes other than space and the control characters 9 to 13.  A document
    fails at once with fewer than 10 words or with over a fifth of its words in repeated runs
    of five; the cascade of ``RULES`` decides on the rest.  Nulls and empty texts fail.
    """
    order = rule_order(docs, text_col, sample_fraction)
    made = {**dict.fromkeys(COUNTS, "long"), "base_failed": "boolean", "kept": "boolean"}

    def judge(texts: pa.Array) -> list:
        counts = text_counts(texts)
        alive = _passing(texts, counts)
        for name in order:
            alive = [x for x in alive if not RULES[name](x[1], x[2])]
        kept = np.zeros(len(texts), bool)
        kept[[i for i, _, _ in alive]] = True
        return [*counts.values(), _base_failed(counts), kept]

    return with_columns(docs, text_col, made, judge)
