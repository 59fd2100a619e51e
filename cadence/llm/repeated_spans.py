"""Removal of long passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts at another place.  The
method is suffix sorting by bucket refinement, stopped at that depth:

1. Start buckets.  Suffixes that start with the same q-gram share a bucket.  Only sampled
   suffixes take part: of the q-grams in a window of ``length`` bytes, the one with the least
   hash.  Equal windows sample the same place, so no repeat is lost.
2. Refinement.  Bucket identifiers of longer strings are put together from those at later
   offsets, so each is computed once from running sums and used again at every depth.  A bucket
   of one suffix is done.  Suffixes that agree on all that surrounds the q-gram are done too:
   all of that is a repeat.
3. What is left, mostly the edges of repeats, is refined window by window around the q-gram.

Sorting is spread by bucket; only sampled places and short surroundings are shuffled for it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cadence.llm.batches import key_groups, pieces, rows, small_batches
from cadence.llm.components import stored
from cadence.llm.texthash import BASE, INVERSE, mix, powers, prefix_sums, range_hash, text_groups
from cadence.operators.joins import bounded_broadcast

REACH_BITS = 16  # a place is an offset and, in the low bits, how far its surroundings reach


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:len(values) - width + 1], ahead[width - 1:len(values)])


def _samples(data: np.ndarray, sums: np.ndarray, offsets: np.ndarray, length: int,
             gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled q-gram hashes and their positions; windows don't cross texts."""
    hashes = (sums[gram:] - sums[:-gram]) * powers(INVERSE, len(sums))[:len(sums) - gram]
    scrambled = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(BASE)
    bits = np.uint64(max(1, len(data)).bit_length())
    ranked = (scrambled >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (_window_minimum(ranked, length - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inner = offsets[1:-1]
    crossing = np.zeros(len(data) + 1, np.int64)
    np.add.at(crossing, np.maximum(inner - length + 1, 0), 1)
    np.add.at(crossing, inner, -1)
    chosen = chosen[np.cumsum(crossing)[:len(chosen)] == 0]
    return hashes, chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])] if len(chosen) else chosen


def remove_repeats(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """Cut every byte that a string of ``length`` bytes occurring elsewhere too covers.

    Occurrences may overlap and may lie in the same text; all are judged on the input, so every
    copy of a repeat goes.  Strings don't cross texts.  Returns the rows of ``docs`` with four
    more columns (which replace any of these names): ``kept_bytes`` (binary: what remains, put
    together), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs that were cut).  A null text is
    empty; texts shorter than ``length`` stay whole.
    """
    spark = docs.sparkSession
    small_batches(spark)
    gram = max(1, length // 3)
    before = length - gram
    made = {"kept_bytes": BinaryType(), "n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType()}
    names = [c for c in docs.columns if c not in made]
    plain = [f"c{i}" for i in range(len(names))]  # so that the columns of docs may have any name
    if text_col not in names:
        raise ValueError(f"{text_col} is the name of a result column")
    at_text = names.index(text_col)
    keyed = docs.select(*[F.col(f"`{c}`").alias(p) for c, p in zip(names, plain)]).withColumn(
        "_text_key", F.xxhash64(F.coalesce(plain[at_text], F.lit(""))))
    texts = keyed.select("_text_key", F.col(plain[at_text]).alias("_text")).where(F.octet_length("_text") >= length)

    def sample(batches):
        seen: Counter[int] = Counter()
        for batch in pieces(batches):
            fresh = []  # two copies of a text tell as much as a thousand
            for key in batch.column(0).to_pylist():
                seen[key] += 1
                fresh.append(seen[key] <= 2)
            if len(seen) > 1_000_000:
                seen.clear()
            batch = batch.filter(pa.array(fresh))
            keys = batch.column(0).to_numpy()
            for first, data, offsets in text_groups(batch.column(1)):
                if len(data) < length:
                    continue
                sums = prefix_sums(data)
                hashes, at = _samples(data, sums, offsets, length, gram)
                text = np.searchsorted(offsets, at, "right") - 1
                start = np.maximum(at - before, offsets[text])
                end = np.minimum(at + length, offsets[text + 1])
                around = mix(range_hash(sums, start, at) + mix(range_hash(sums, at, end), 1)
                             + ((at - start) << REACH_BITS | (end - at)).astype(np.uint64), 2)
                yield rows(gram=mix(hashes[at]).view(np.int64), around=around.view(np.int64),
                           text_key=keys[first + text], place=(at - offsets[text]) << REACH_BITS | (end - at))

    def refine(batches):
        """Drop buckets of one; tell which places repeat with all around them, and which need a closer look."""
        for (grams, around, keys, places), _ in key_groups(batches):
            new_gram = np.concatenate([[True], grams[1:] != grams[:-1]])
            new = np.concatenate([[True], around[1:] != around[:-1]]) | new_gram
            bucket, part = np.cumsum(new_gram) - 1, np.cumsum(new) - 1
            repeats = np.bincount(part)[part] > 1
            closer = (np.bincount(bucket[new])[bucket] > 1) & new
            same = ~new & np.concatenate([[False], (keys[1:] == keys[:-1]) & (places[1:] == places[:-1])])
            keep = (repeats | closer) & ~same
            yield rows(gram=grams[keep], text_key=keys[keep], place=places[keep], repeats=repeats[keep], closer=closer[keep])

    def surroundings(batches):
        for batch in pieces(batches):
            grams, places, repeats = (batch.column(i) for i in (2, 3, 4))
            for row, (key, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())):
                at = grams.offsets[row].as_py(), grams.offsets[row + 1].as_py()
                own = places.values.to_numpy()[at[0]:at[1]]
                around = [text[max(0, (p >> REACH_BITS) - before):(p >> REACH_BITS) + (p & (1 << REACH_BITS) - 1)]
                          for p in own.tolist()]
                yield rows(gram=grams.values[at[0]:at[1]], text_key=np.full(len(own), key), place=own,
                           repeats=repeats.values[at[0]:at[1]], around=pa.array(around, pa.binary()))

    def windows(batches):
        """Compare all windows around equal q-grams; give the stretch that repeated ones cover."""
        for (grams, keys, places, repeats, around), _ in key_groups(batches):
            new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (keys[1:] != keys[:-1]) | (places[1:] != places[:-1])])
            grams, keys, places, repeats, around = (x[new] for x in (grams, keys, places, repeats, around))
            bounds = np.cumsum([0, *map(len, around)])
            sums = prefix_sums(np.frombuffer(b"".join(around), np.uint8))
            left = np.minimum(places >> REACH_BITS, before)
            count = np.maximum(np.diff(bounds) - length + 1, 0)
            row = np.repeat(np.arange(len(grams)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start, half = bounds[row] + step, length // 2
            window = mix(range_hash(sums, start, start + half)) + range_hash(sums, start + half, start + length)
            window = mix(window + mix(grams.view(np.uint64))[row] + (left[row] - step).astype(np.uint64), 4)
            _, which, seen = np.unique(window, return_inverse=True, return_counts=True)
            hit = (seen[which] > 1) & ~repeats[row]
            row, step = row[hit], step[hit]
            if len(row):
                edge = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
                own = row[edge]
                begin = (places >> REACH_BITS)[own] - left[own]
                last = step[np.append(edge[1:], len(row)) - 1]
                yield rows(text_key=keys[own], start=begin + step[edge], end=begin + last + length)

    def cut(batches):
        for batch in pieces(batches):
            texts = batch.column(at_text).cast(pa.binary()).to_pylist()
            kept, counts = [], []
            for text, spans in zip(texts, batch.column(len(plain)).to_pylist()):
                text, parts, done, removed, runs = text or b"", [], 0, 0, 0
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if span[0] > done or not runs:
                        parts.append(text[done:span[0]])
                        runs += 1
                        removed += span[1] - span[0]
                    else:
                        removed += max(0, span[1] - done)
                    done = max(done, span[1])
                parts.append(text[done:])
                kept.append(b"".join(parts))
                counts.append((len(text), removed, runs))
            sizes = np.array(counts, np.int64).reshape(-1, 3)
            yield rows(**dict(zip(plain, batch.columns)), kept_bytes=pa.array(kept, pa.binary()), n_bytes=sizes[:, 0], n_removed=sizes[:, 1], n_spans=sizes[:, 2])

    places = stored(
        texts.mapInArrow(sample, "gram long, around long, text_key long, place long")
        .repartition("gram").sortWithinPartitions("gram", "around", "text_key", "place")
        .mapInArrow(refine, "gram long, text_key long, place long, repeats boolean, closer boolean"), spark, "places")
    closer = (places.where("closer").groupBy("text_key").agg(F.collect_list(F.struct("gram", "place", "repeats")).alias("p"))
              .select("text_key", "p.gram", "p.place", "p.repeats"))
    wanted = bounded_broadcast(stored(closer.select("text_key"), spark, "texts"))
    around = (texts.join(wanted, F.col("_text_key") == F.col("text_key"), "left_semi")
              .join(closer, F.col("_text_key") == F.col("text_key"))
              .select("_text_key", "_text", "gram", "place", "repeats")
              .mapInArrow(surroundings, "gram long, text_key long, place long, repeats boolean, around binary"))
    edges = (around.repartition("gram").sortWithinPartitions("gram", "text_key", "place")
             .mapInArrow(windows, "text_key long, start long, end long"))
    at, reach = F.shiftright("place", REACH_BITS), F.col("place").bitwiseAND((1 << REACH_BITS) - 1)
    whole = places.where("repeats").select("text_key", F.greatest(at - before, F.lit(0)).alias("start"), (at + reach).alias("end"))
    spans = (whole.where(F.col("end") - F.col("start") >= length).union(edges)
             .groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    schema = StructType([*(StructField(p, docs.schema[c].dataType) for c, p in zip(names, plain)),
                         *(StructField(c, kind) for c, kind in made.items())])
    return (keyed.join(spans, F.col("_text_key") == F.col("text_key"), "left").select(*plain, "_spans")
            .mapInArrow(cut, schema).toDF(*names, *made))
