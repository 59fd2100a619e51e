"""Surrogate keys for fact rows.

``surrogate_unique`` gives unique, sparse 64-bit ids with no shuffle.

``dense_sequence`` gives dense ids ``start, start+1, ...`` in a total order,
the way a database sequence numbers rows of an ordered insert.  A single-task
window over all rows would not survive the data volumes this library targets,
so the numbering is distributed:

1. range-partition and sort the rows (one shuffle, balanced by sampling; a
   random tie-breaker spreads runs of identical rows over partitions),
2. store the sorted rows under the checkpoint folder, as Parquet with each row's
   partition and position, which fixes both and cuts lineage,
3. count rows per partition (one small row per partition) and turn the counts
   into offsets,
4. id = start + offset of the partition + position inside the partition.

Only the per-partition offsets (bounded by the partition count) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import scratch_dir


def surrogate_unique(df: DataFrame, name: str) -> DataFrame:
    """Add a unique, non-dense, non-repeatable 64-bit id."""
    return df.withColumn(name, F.monotonically_increasing_id())


def dense_sequence(df: DataFrame, name: str, order_by: Sequence[Column | str],
                   start: int | Column = 0, seed: int = 17) -> DataFrame:
    """Add ``name`` numbering rows densely from ``start`` in ``order_by`` order.

    Rows tied on every ``order_by`` column receive consecutive ids in an
    arbitrary order.  ``start`` may be a literal or a column expression that is
    constant over the frame (such as a scalar subquery result).
    """
    spark = df.sparkSession
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    columns = df.columns
    tied = df.withColumn("_tie", F.rand(seed))
    ordered = tied.orderBy(*order, F.col("_tie")).drop("_tie")
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit(2 ** 33 - 1))
    fixed = ordered.select("*", F.spark_partition_id().alias("_part"), in_partition.alias("_pos"))
    folder = scratch_dir(spark, "dense-ids")
    fixed.write.parquet(folder)
    placed = spark.read.schema(fixed.schema).parquet(folder)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn(
        name, (start_col.cast("long") + F.col("_off") + F.col("_pos")).cast("long"))
    return numbered.select(name, *columns)
