"""Hard negatives for contrastive training, scored exactly with packed multiplication.

Components are whole numbers.  Shifted to start at zero, those of several candidates fit side by side
in one wide number, each in a field of its own (a Kronecker packing): one multiplication per anchor
component then serves all of them, and the sums are read from the fields.  The wide numbers are
doubles, which hold whole numbers of up to 53 bits exactly and multiply fastest.

Two searches use this.  The first finds each anchor's positives, the second the negatives whose
score lies in a band set by each positive's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.batches import matrix, rows
from cadence.llm.components import stored

EXACT_BITS = 53
BLOCK = 1024
NONE = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all whole-number rows of two matrices, several candidates per multiplication."""
    low_a, low_c = anchors.min(initial=0), candidates.min(initial=0)
    a, c = anchors - low_a, candidates - low_c
    width = a.shape[1]
    bits = max(1, (width * int(a.max(initial=0)) * int(c.max(initial=0))).bit_length())
    fields = EXACT_BITS // bits
    if fields:
        groups = -(-len(c) // fields)
        wide = np.zeros((groups, width))
        for field in range(fields):
            part = c[field * groups:(field + 1) * groups]
            wide[:len(part)] += part * float(1 << bits * field)
        sums = (a.astype(float) @ wide.T).astype(np.int64)
        sums = np.concatenate([sums >> bits * field & (1 << bits) - 1 for field in range(fields)], 1)[:, :len(c)]
    else:  # too wide even for one field: 64-bit numbers, which are exact as long as the score fits
        sums = a @ c.T
    return sums + low_c * a.sum(1)[:, None] + low_a * c.sum(1) + width * low_a * low_c


def _first(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest allowed scores; ties go to the earlier column."""
    masked = np.where(allowed, scores, NONE)
    if masked.shape[1] > k:
        allowed &= masked >= np.partition(masked, masked.shape[1] - k, axis=1)[:, [masked.shape[1] - k]]
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], column[keep]


def _blocks(batches):
    """Blocks of rows by id: every column as bytes, the vectors with their width."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            part = part.take(pa.array(np.argsort(part.column(0).to_numpy(), kind="stable")))
            width = int(part.column(4).value_lengths().to_numpy().max())
            yield rows(**{c: pa.array([part.column(i).to_numpy().tobytes()]) for i, c in enumerate(("id", "label", "positive", "score"))},
                       width=pa.array([width]), vectors=pa.array([matrix(part.column(4), width).astype(np.int64).tobytes()]))


def _search(queries: DataFrame, candidates: DataFrame, k: int, band: tuple[int, int] | None, parts: int) -> DataFrame:
    """Each query's ``k`` best candidates: of its own label, or of other labels with a score in its band.

    All blocks of queries go to each of ``parts``, over which the blocks of candidates are dealt.
    """
    def found(batches):
        for batch in batches:
            for row in range(len(batch)):
                values = [column[row].as_py() for column in batch.columns]
                (ids, labels, positive, score, own), (other, other_labels, _, _, vectors) = (
                    [*(np.frombuffer(v, np.int64) for v in side[:4]), np.frombuffer(side[5], np.int64).reshape(-1, side[4])]
                    for side in (values[:6], values[6:]))
                width = max(own.shape[1], vectors.shape[1])
                own, vectors = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (own, vectors))
                scores = packed_products(own, vectors)
                same = labels[:, None] == other_labels
                if band:
                    hundred = 100 * scores
                    allowed = ~same & (hundred >= band[0] * score[:, None]) & (hundred <= band[1] * score[:, None])
                else:
                    allowed = same & (ids[:, None] != other)
                i, j = _first(scores, allowed, k)
                yield rows(anchor_id=ids[i], positive_id=positive[i], positive_score=score[i], id=other[j], score=scores[i, j])

    block = "id binary, label binary, positive binary, score binary, width long, vectors binary"
    deal = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = queries.mapInArrow(_blocks, block).select(F.struct("*").alias("a"), deal.alias("part"))
    dealt = candidates.mapInArrow(_blocks, block).select(F.struct("*").alias("b"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    names = [f"{side}_{name}" for side in "ab" for name in block.split()[::2]]
    return (asked.join(dealt, "part").select("a.*", "b.*").toDF(*names)
            .mapInArrow(found, "anchor_id long, positive_id long, positive_score long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90),
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        parts: int | None = None) -> DataFrame:
    """For each anchor and each of its positives, the best-scored rows of other labels within a band.

    Components become ``floor(scale * x)``; a score is the inner product with the anchor, and ties go to
    the smaller id.  Positives are the anchor's ``positives`` best other rows of its label.  A row of
    another label qualifies if its score is within ``band`` (in percent) of the positive's, so a positive
    with a negative score has none.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.  Rows take no part if their id, label
    or vector is null or a component is null or not finite; a shorter vector counts as filled up with
    zeros.  Of rows that share an id, that with the smallest label and vector counts.  A hundred times
    a score must fit in 64 bits.
    """
    spark = vectors.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    good = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & good)
              .select(F.col(id_col).cast("long").alias("id"), is_anchor.alias("anchor"),
                      F.struct(F.col(label_col).alias("label"), whole.alias("vector")).alias("row")))
    # a label's hash stands for it; whole numbers of one type never share one
    items = stored(usable.groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
                   .select("id", F.xxhash64("row.label").alias("label"), F.lit(0).cast("long").alias("positive"),
                           F.lit(0).cast("long").alias("score"), "row.vector", "anchor"), spark, "items")
    candidates, anchors = items.drop("anchor"), items.where("anchor").drop("anchor")
    near = stored(_search(anchors, candidates, positives, None, parts)
                  .select("anchor_id", F.col("id").alias("positive"), "score"), spark, "positives")
    asked = (anchors.drop("positive", "score").join(near, F.col("id") == F.col("anchor_id"))
             .select("id", "label", "positive", "score", "vector"))
    return _search(asked, candidates, negatives, band, parts).select(
        "anchor_id", "positive_id", F.col("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
