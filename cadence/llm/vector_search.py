"""Exact top-k search by inner product with branch and bound over dimension blocks.

Vectors are stored by column: a block of candidates is one array with a row per dimension.  A
query adds up its scores one block of dimensions at a time.  What the remaining dimensions can
still add is bounded by the remaining mass (the product of the lengths of both remainders), so
candidates that can't reach the k-th best any more are dropped and the rest are packed together
before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.batches import rows

DIMENSIONS = 16
PACK = 4096


def _pack(batches):
    """Blocks of vectors in column layout: ids in order and, dimension by dimension, the values."""
    for batch in batches:
        for at in range(0, len(batch), PACK):
            part = batch.slice(at, PACK)
            part = part.take(pa.array(np.argsort(part.column(0).to_numpy(), kind="stable")))
            vectors = part.column(1)
            width = int(np.max(vectors.value_lengths().to_numpy()))
            columns = np.zeros((width, len(part)), np.int64)
            lengths = vectors.value_lengths().to_numpy()
            which = np.repeat(np.arange(len(part)), lengths)
            step = np.arange(len(which)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            columns[step, which] = vectors.flatten().to_numpy()
            yield rows(ids=pa.array([part.column(0).to_numpy().tobytes()]), dims=pa.array([width], pa.int32()),
                       columns=pa.array([columns.tobytes()]))


def _remaining(columns: np.ndarray) -> np.ndarray:
    """Lengths of what is left of each vector after each block of dimensions."""
    squares = np.add.reduceat(columns.astype(np.float64) ** 2, np.arange(0, len(columns), DIMENSIONS), axis=0)
    left = np.cumsum(squares[::-1], axis=0)[::-1]
    return np.sqrt(np.concatenate([left[1:], np.zeros((1, columns.shape[1]))])) * (1 + 1e-9)


def _items(ids: np.ndarray) -> np.ndarray:
    """Where each item starts in sorted ids."""
    return np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))


def _best(query: np.ndarray, query_left: np.ndarray, columns: np.ndarray, left: np.ndarray, ids: np.ndarray,
          own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive), np.int64)
    for step, at in enumerate(range(0, len(columns), DIMENSIONS)):
        block = columns[at:at + DIMENSIONS]
        scores = scores + query[at:at + DIMENSIONS] @ (block if len(alive) == block.shape[1] else block[:, alive])
        if len(alive) > k:
            slack = query_left[step] * left[step][alive] + 1e-6
            least = np.maximum.reduceat(scores - slack, _items(ids[alive]))  # rows of one item count once
            if len(least) > k:
                floor = np.partition(least, len(least) - k)[len(least) - k]
                keep = scores + slack >= floor
                alive, scores = alive[keep], scores[keep]
    if not len(alive):
        return ids[alive], scores
    first = _items(ids[alive])
    found, scores = ids[alive[first]], np.maximum.reduceat(scores, first)
    order = np.lexsort((found, -scores))[:k]
    return found[order], scores[order]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                       vector_col: str = "embedding", parts: int | None = None) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the highest inner product.

    Components become ``floor(scale * x)``, so scores are whole numbers and exact.  Returns
    ``query_id``, ``rank`` (from 1), the candidate's id and ``score``; ties go to the smaller id, and
    all candidates are returned if there are fewer than ``k``.  Vectors that are null or hold a
    null, NaN or infinite component take no part, nor do null ids; a shorter vector counts as
    filled up with zeros.  Rows with the same id are one item: they never match each other, take one
    rank, and score as their best row does.
    Queries meet all candidates block by block: the candidates stay where they are dealt, and the
    packed queries are sent to each of their ``parts``.
    """
    spark = vectors.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    good = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & good & (F.size(vector_col) > 0))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    packed = "ids binary, dims int, columns binary"
    candidates = (usable.select(F.col(id_col).cast("long"), whole).mapInArrow(_pack, packed)
                  .withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts))))
    queries = (usable.where(is_query).select(F.col(id_col).cast("long"), whole).mapInArrow(_pack, packed)
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))

    def unpack(ids: bytes, dims: int, columns: bytes) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(ids, np.int64)
        return ids, np.frombuffer(columns, np.int64).reshape(dims, len(ids))

    def search(batches):
        for batch in batches:
            for row in range(len(batch)):
                a, b, c, d, e, f = (x[row].as_py() for x in batch.columns)
                (asked, query), (ids, columns) = unpack(a, b, c), unpack(d, e, f)
                dims = max(len(query), len(columns))
                query, columns = (np.pad(x, ((0, dims - len(x)), (0, 0))) for x in (query, columns))
                query_left, left = _remaining(query), _remaining(columns)
                found = [_best(query[:, i], query_left[:, i], columns, left, ids, own, k) for i, own in enumerate(asked.tolist())]
                yield rows(query_id=np.repeat(asked, [len(x) for x, _ in found]), id=np.concatenate([x for x, _ in found]),
                           score=np.concatenate([x for _, x in found]))

    pairs = queries.toDF("a", "b", "c", "part").join(candidates.toDF("d", "e", "f", "part"), "part").drop("part")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.mapInArrow(search, "query_id long, id long, score long")
            .groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
