"""Counting value changes between consecutive rows of each entity.

A window partitioned by entity alone would send every row of a heavy entity
(one account can hold a tenth of all events) to one task.  Instead rows are cut
into chunks of (entity, time bucket):

* pairs inside a chunk come from ``lag`` over a window partitioned by the chunk;
* pairs that cross chunks come from each chunk's first and last value — one
  small row per chunk — with ``lag`` over the entity's chunks.

Both windows see bounded partitions, and the two sets of pairs together are
exactly the consecutive pairs of the whole ordered sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_transitions(df: DataFrame, entity: str, value: str, order_by: Sequence[str],
                      bucket: Column, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Per entity, count consecutive (previous, next) value pairs and the last value.

    ``bucket`` must be non-decreasing along ``order_by`` within an entity (for
    example an hour number derived from the leading time column).  ``pairs``
    maps an output column to the (from, to) values it counts.  Returns
    ``entity``, one column per pair and ``last_<value>``.
    """
    chunked = df.select(F.col(entity), F.col(value), *[F.col(c) for c in order_by],
                        bucket.alias("_bucket"))
    order = [F.col(c) for c in order_by] + [F.col(value)]
    in_chunk = Window.partitionBy(entity, "_bucket").orderBy(*order)
    with_prev = chunked.withColumn("_prev", F.lag(value).over(in_chunk))

    inner = with_prev.groupBy(entity, "_bucket").agg(
        *[F.count_if((F.col("_prev") == F.lit(a)) & (F.col(value) == F.lit(b))).alias(name)
          for name, (a, b) in pairs.items()],
        F.min(F.struct(*order)).alias("_first"),
        F.max(F.struct(*order)).alias("_last"))

    across = Window.partitionBy(entity).orderBy("_bucket")
    edges = inner.select(
        entity, "_bucket", *pairs.keys(),
        F.col(f"_first.{value}").alias("_head"),
        F.col(f"_last.{value}").alias("_tail"),
        F.lag(F.col(f"_last.{value}")).over(across).alias("_prev_tail"))
    boundary = [F.when((F.col("_prev_tail") == F.lit(a)) & (F.col("_head") == F.lit(b)), 1)
                .otherwise(0) for a, b in pairs.values()]
    return edges.groupBy(entity).agg(
        *[F.sum(F.col(name) + term).cast("long").alias(name)
          for name, term in zip(pairs.keys(), boundary)],
        F.max(F.struct("_bucket", "_tail")).alias("_lastv"),
    ).select(entity, *pairs.keys(), F.col("_lastv._tail").alias(f"last_{value}"))
