"""Similarity join of texts on the Jaccard similarity of their word n-grams.

Method: partition-and-enumerate signatures.  Sets are banded by size, and each band divides
the feature domain (all n-gram hashes) into a number of partitions.  Two sets that are similar
enough differ in too few features to disturb every partition, so they agree on one partition's
whole content, and that content's hash is their shared signature:

* Large sets.  If two sets of at most ``m`` features have similarity ``s``, they differ in at
  most ``2m(1-s)/(1+s)`` features.  With four features a partition, a set nearly always fills more
  partitions than that, so one of them is undisturbed.
* Small sets, and the rare large ones that fill too few partitions.  Some filled partition has a
  local similarity of ``s`` or more, so its ``k`` features are also enumerated with up to
  ``k(1-s)`` of them left out.

One of the two always holds, so no link is lost.  Sets that share a signature are candidates, and
every link is confirmed on the whole sets.  Equal sets are one vertex from the start, so copies
cost nothing.  Large groups of near copies are joined with few pairs: sets with a common signature
are first tried against one of them, then each against the one that looks most like it in another
component.  Only pairs that are in different components even then are all tried.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import connected_components, stored
from cadence.llm.batches import key_groups, pieces, rows, small_batches
from cadence.llm.texthash import mix, shingle_sets
from cadence.operators.joins import bounded_broadcast

SMALL_SET = 64
SMALL_LOAD, LARGE_LOAD = 3, 4
FEW = 4  # a set with more likely partners than this is first tried against the likeliest only
SLICE = 2048  # sets of one signature that are compared with as many others in one task
COMMON = 16  # a signature of more sets than this is skipped where a rarer one must exist


class Signatures:
    """Size bands, partitions and signatures for one similarity (in percent, 80 or more)."""

    def __init__(self, percent: int):
        if not 80 <= percent <= 100:
            raise ValueError("the similarity must be from 80 to 100 percent")
        self.percent = percent
        ratio, low = 1.5625, [1]
        while low[-1] < 1 << 40:
            low.append(max(low[-1] + 1, int(low[-1] * ratio)))
        self.low = np.array(low)

    def most_differences(self, total: int) -> int:
        """Most features in which two linked sets of ``total`` features together differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def _parts(self, features: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        largest = int(self.low[band + 1]) - 1
        parts = -(-largest // (SMALL_LOAD if largest <= SMALL_SET else LARGE_LOAD))
        part = (mix(features, 7) >> np.uint64(16)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        part = part[order]
        return order, part, np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))

    def band(self, size: int) -> int:
        return int(np.searchsorted(self.low, size, "right")) - 1

    def spare(self, features: np.ndarray) -> int:
        """How many signatures of a set can be skipped with one of a smaller linked set left."""
        band = self.band(len(features))
        if self.low[band + 1] - 1 <= SMALL_SET:
            return 0
        return max(0, len(self._parts(features, band)[2]) - self.most_differences(2 * len(features)))

    def of(self, features: np.ndarray) -> np.ndarray:
        """Signatures of a set: for its own band, and the next if a linked set may lie there."""
        band = self.band(len(features))
        reach = len(features) * 100 // self.percent >= self.low[band + 1]
        found = []
        for at in range(band, band + 1 + reach):
            order, part, first = self._parts(features, at)
            codes = mix(features[order], 11)
            sums = np.add.reduceat(codes, first)
            # with more filled partitions than features can differ, one of them is undisturbed
            most = self.most_differences(len(features) + len(features) * 100 // self.percent)
            if self.low[at + 1] - 1 <= SMALL_SET or len(first) <= most:
                ends = np.append(first[1:], len(codes))
                more = [(i, sums[i:i + 1] - np.sum(codes[list(out)], dtype=np.uint64))
                        for i, (a, b) in enumerate(zip(first.tolist(), ends.tolist()))
                        for n in range(1, (b - a) * (100 - self.percent) // 100 + 1)
                        for out in combinations(range(a, b), n)]
                if more:
                    first = np.concatenate([first, first[[i for i, _ in more]]])
                    sums = np.concatenate([sums, *[s for _, s in more]])
            found.append(mix(mix(sums) + part[first], at))
        return np.concatenate(found)


def _set_id(features: np.ndarray) -> int:
    if not len(features):
        return 0
    return int(mix(np.array([np.sum(mix(features, 3), dtype=np.uint64)]), len(features)).view(np.int64)[0])


def _histogram(features: np.ndarray) -> bytes:
    """Feature counts in about a bucket per feature, two buckets a byte; sets differ at least as much.

    Features spread evenly over the buckets, so the limit of 15 is never met.
    """
    buckets = 1 << max(4, len(features).bit_length())
    counts = np.bincount((mix(features, 5) >> np.uint64(8)).astype(np.int64) & (buckets - 1), minlength=buckets)
    counts = np.minimum(counts, 15).astype(np.uint8)
    return (counts[::2] | counts[1::2] << 4).tobytes()


def _fold(counts: bytes, width: int) -> np.ndarray:
    """A histogram with only ``2 * width`` buckets."""
    packed = np.frombuffer(counts, np.uint8).reshape(-1, width)
    return np.concatenate([(packed & 15).sum(0, dtype=np.int16), (packed >> 4).sum(0, dtype=np.int16)])


def _differ_at_least(a: bytes, b: bytes) -> int:
    width = min(len(a), len(b))
    return int(np.abs(_fold(a, width) - _fold(b, width)).sum())


def jaccard_classes(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Link texts whose word n-gram sets have the given Jaccard similarity; name each class.

    Returns a row per input row: the id, ``n_shingles`` (size of its set of distinct runs of
    ``words`` words in lower case; a shorter text is one run) and ``component_id`` (smallest id
    that links lead to, its own included).  Nulls and texts without words have an empty set and
    are linked with nothing.  Equal texts always share a class.  A null id takes part, but
    never names a class that has another id.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signatures = Signatures(percent)

    def describe(batches):
        for batch in pieces(batches):
            found = [(_set_id(s), len(s), signatures.spare(s) if len(s) else 0, _histogram(s)) for s in shingle_sets(batch.column(1), words)]
            ids, sizes, spare, counts = zip(*found) if found else ([],) * 4
            yield rows(doc_id=batch.column(0), set_id=pa.array(ids, pa.int64()), size=pa.array(sizes, pa.int64()),
                       spare=pa.array(spare, pa.int64()), counts=pa.array(counts, pa.binary()), text_key=batch.column(2))

    def sign(batches):
        seen: set[int] = set()
        for batch in pieces(batches):
            keys, owners = [], []
            for features in shingle_sets(batch.column(0), words):
                own = _set_id(features)
                if len(features) and own not in seen:
                    if len(seen) < 1_000_000:
                        seen.add(own)
                    keys.append(signatures.of(features))
                    owners.append(np.full(len(keys[-1]), own))
            if keys:
                yield rows(signature=np.concatenate(keys).view(np.int64), set_id=np.concatenate(owners))

    def shared(batches):
        """Rows of signatures that several sets have, with the group's size and one of its sets."""
        for (keys, owners), starts in key_groups(batches):
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])])
            keys, owners = keys[new], owners[new]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            # one of the first sets, by signature: near copies share many signatures and so meet several
            pick = mix(keys[starts].view(np.uint64), 2) % np.minimum(sizes, 4).astype(np.uint64)
            hub = owners[starts + pick.astype(np.int64)]
            many = np.repeat(sizes, sizes) > 1
            yield rows(signature=keys[many], set_id=owners[many], hub=np.repeat(hub, sizes)[many], sets=np.repeat(sizes, sizes)[many])

    def mixed(batches):
        """Rows of signatures whose sets are in several components."""
        for (keys, owners, parts, asking), starts in key_groups(batches):
            several = np.minimum.reduceat(parts, starts) != np.maximum.reduceat(parts, starts)
            keep = np.repeat(several, np.diff(np.append(starts, len(parts)))) & np.repeat(
                np.maximum.reduceat(asking, starts), np.diff(np.append(starts, len(parts))))
            yield rows(signature=keys[keep], set_id=owners[keep], asking=asking[keep])

    def apart(batches, few: int | None):
        """Pairs of a signature's sets from different components that may be linked by size and histogram.

        A set with more than ``few`` such partners is paired only with the one whose histogram is closest;
        the tile is then named, to be looked at again.
        """
        tried = np.zeros(0, np.uint64)
        for (tiles, owners, sides, parts, sizes, asks, counts), starts in key_groups(batches):
            several = np.minimum.reduceat(parts, starts) != np.maximum.reduceat(parts, starts)
            left, right, unfinished = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], set()
            for a, b in zip(starts[several].tolist(), np.append(starts[1:], len(parts))[several].tolist()):
                order = np.argsort(sizes[a:b], kind="stable")
                own, part, size, side, asking = (x[a:b][order] for x in (owners, parts, sizes, sides, asks))
                width = min(map(len, counts[a:b]))
                table = np.stack([_fold(c, width) for c in counts[a:b][order]])
                for i in np.flatnonzero(asking).tolist():
                    least = np.searchsorted(size, -(-size[i] * percent // 100))
                    other = least + np.flatnonzero((part[least:i] != part[i]) & (side[least:i] != side[i]))
                    if len(other):
                        apart_by = np.abs(table[other] - table[i]).sum(1)
                        close = apart_by <= signatures.most_differences(size[other] + size[i])
                        other = other[close]
                        if few is not None and len(other) > few:
                            other = other[[np.argmin(apart_by[close])]]
                            unfinished.add(int(tiles[a]))
                        left.append(np.minimum(own[other], own[i]))
                        right.append(np.maximum(own[other], own[i]))
            x, y = np.concatenate(left), np.concatenate(right)
            pair, first = np.unique(mix(x.view(np.uint64)) + y.view(np.uint64), return_index=True)
            new = ~np.isin(pair, tried)
            if new.any():
                tried = np.concatenate([tried, pair[new]]) if len(tried) < 2_000_000 else pair[new]
                yield rows(a=x[first[new]], b=y[first[new]], tile=pa.nulls(int(new.sum()), pa.int64()))
            if unfinished:
                none = pa.nulls(len(unfinished), pa.int64())
                yield rows(a=none, b=none, tile=pa.array(list(unfinished), pa.int64()))

    def may_link(batches):
        for batch in batches:
            a, b, m, n, x, y = (c.to_pylist() for c in batch.columns)
            keep = [_differ_at_least(p, q) <= signatures.most_differences(i + j) for i, j, p, q in zip(m, n, x, y)]
            yield rows(a=batch.column(0), b=batch.column(1)).filter(pa.array(keep, pa.bool_()))

    def features(batches):
        seen: set[int] = set()
        for batch in pieces(batches):
            fresh = []  # rows may repeat with their id
            for own in batch.column(0).to_pylist():
                fresh.append(own not in seen)
                seen.add(own)
            batch = batch.filter(pa.array(fresh, pa.bool_()))
            yield rows(id=batch.column(0), features=pa.array([s.tobytes() for s in shingle_sets(batch.column(1), words)], pa.binary()))

    def linked(batches):
        for batch in batches:
            x, y = (c.to_pylist() for c in batch.columns[2:])
            keep = []
            for p, q in zip(x, y):
                p, q = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
                both = len(np.intersect1d(p, q, assume_unique=True))
                keep.append(100 * both >= percent * (len(p) + len(q) - both))
            yield rows(a=batch.column(0), b=batch.column(1)).filter(pa.array(keep, pa.bool_()))

    described = stored(texts.mapInArrow(
        describe, f"doc_id {id_type}, set_id long, size long, spare long, counts binary, text_key long"), spark, "sets")
    sets = described.where("size > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("spare").alias("spare"),
        F.first("counts").alias("counts"),
        # a text of the set: that of the smallest id, or any if no row has an id
        F.coalesce(F.min_by("text_key", "doc_id"), F.min("text_key")).alias("text_key"))
    sets = stored(sets, spark, "distinct-sets")

    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose whole sets are similar enough; texts of other documents aren't moved."""
        close = stored(pairs.join(side("a", "size", "counts"), "a").join(side("b", "size", "counts"), "b")
                       .select("a", "b", "a_size", "b_size", "a_counts", "b_counts")
                       .mapInArrow(may_link, "a long, b long"), spark, "close-pairs")
        wanted = (close.select(F.col("a").alias("set_id")).union(close.select("b")).distinct()
                  .join(sets, "set_id").select("set_id", F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key")))
        # ids may be null or shared by several texts, so the text has to match too
        same = (F.col("text_key") == F.col("own_key")) & F.col("doc_id").eqNullSafe(F.col("own_id"))
        whole = stored(texts.join(bounded_broadcast(wanted), same)
                       .select("set_id", "text").mapInArrow(features, "id long, features binary")
                       .dropDuplicates(["id"]), spark, "features")
        return (close.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b").select("a", "b", "x", "y")
                .mapInArrow(linked, "a long, b long"))

    candidates = stored(
        texts.select("text").mapInArrow(sign, "signature long, set_id long")
        .repartition("signature").sortWithinPartitions("signature", "set_id")
        .mapInArrow(shared, "signature long, set_id long, hub long, sets long"), spark, "signatures")
    stars = candidates.where("hub <> set_id").select(F.least("hub", "set_id").alias("a"),
                                                     F.greatest("hub", "set_id").alias("b")).distinct()
    links = stored(confirmed(stars), spark, "star-links")
    parts = connected_components(links, spark)

    common = F.col("sets") > COMMON
    needs = (candidates.where(common).groupBy("set_id").agg(F.count("*").alias("skipped"))
             .join(sets, "set_id").where("skipped >= spare").select("set_id", F.lit(True).alias("needs")))
    # of a signature's two sets, one was already tried against the other
    left = stored(
        candidates.where("sets > 2").join(parts.withColumnRenamed("id", "set_id"), "set_id", "left").join(needs, "set_id", "left")
        .select("signature", "set_id", F.coalesce("component", "set_id").alias("component"), (~common | F.col("needs").isNotNull()).alias("asking"))
        .repartition("signature").sortWithinPartitions("signature")
        .mapInArrow(mixed, "signature long, set_id long, asking boolean"), spark, "mixed")
    if not left.isEmpty():
        # a signature of many sets is compared in tiles: each slice of its sets with each
        slices = left.groupBy("signature").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
        own = F.pmod(F.xxhash64("set_id"), F.col("slices"))
        tiles = (left.join(slices, "signature").withColumn("own", own)
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
                 .select(F.xxhash64("signature", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "set_id",
                         F.when(F.col("own") == F.col("other"), F.col("set_id")).otherwise(F.col("own")).alias("side"), "asking"))
        for few in (FEW, None):
            rest = (tiles.join(parts.withColumnRenamed("id", "set_id"), "set_id", "left").join(sets.select("set_id", "size", "counts"), "set_id")
                    .select("tile", "set_id", "side", F.coalesce("component", "set_id").alias("component"), "size", "asking", "counts")
                    .repartition("tile").sortWithinPartitions("tile")
                    .mapInArrow(partial(apart, few=few), "a long, b long, tile long"))
            rest = stored(rest, spark, "pairs")
            more = stored(confirmed(rest.where("tile is null").select("a", "b").distinct()), spark, "more-links")
            if not more.isEmpty():
                parts = connected_components(parts.toDF("a", "b").union(more), spark)
            unfinished = rest.where("tile is not null").select("tile").distinct()
            if unfinished.isEmpty():
                break
            tiles = tiles.join(unfinished, "tile", "left_semi")

    named = (sets.select("set_id", "doc_id").join(parts.withColumnRenamed("id", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("set_id", "component_id")
    return described.join(named, "set_id", "left").select(
        F.col("doc_id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
