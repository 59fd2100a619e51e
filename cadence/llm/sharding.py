"""Random sharding of a dataset by a two-pass external shuffle.

Pass one scatters the records over buckets by a seeded hash; a bucket fits in a task's memory.
Pass two shuffles each bucket in memory (Spark's ``shuffle`` is a Fisher-Yates shuffle) and
writes it.  The buckets one after another are a random order of all records, from which the
shards are dealt in turn, so their row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.components import stored
from cadence.operators.joins import bounded_broadcast


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 17, text_col: str = "text",
                        bucket_bytes: int = 8 << 20) -> DataFrame:
    """All rows of ``docs`` in random order, with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    The result is read from the written buckets.  Rows that repeat, nulls and long texts take
    part like any other; existing columns named ``shard`` or ``slot`` are replaced.  Placement
    is repeatable for the same files, seed and bucket size.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    # the row number spreads equal rows, so no bucket can grow with a hot key
    row = docs.select(F.monotonically_increasing_id().alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    scattered = row.withColumn("bucket", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(buckets)))
    mixed = (scattered.groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("id", "row"))).alias("rows"))
             .select("bucket", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("at", "item"))
             .select("bucket", F.col("at").cast("long").alias("at"), "item.row"))
    written = stored(mixed, spark, "buckets")
    sizes = written.groupBy("bucket").agg(F.count("*").alias("n"))
    # one row per bucket: a table of a millionth of the data
    order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("at")
    return (written.join(bounded_broadcast(offsets), "bucket")
            .select("row.*", (place % shards).cast("int").alias("shard"), F.floor(place / shards).alias("slot")))
