"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import scratch_dir


def stored(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back: work done once, lineage cut."""
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _to_smallest(links: DataFrame, keep_own: bool) -> DataFrame:
    """Re-link each vertex's neighbours (``b``) to the smallest of them and the vertex (``a``)."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = links.join(least, "a")
    out = moved.where("b > a" if not keep_own else "true").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if keep_own:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame, spark: SparkSession) -> DataFrame:
    """The component of every linked vertex: ``(id, component)``, named by its smallest vertex.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links don't matter.
    Alternates two rewrites: every vertex hands its larger neighbours to its smallest
    neighbour, then its smaller neighbours.  The table never grows beyond the links given, and
    after a number of turns logarithmic in the component size it is a star per component.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), spark, "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, keep_own=False)
        links = stored(_to_smallest(large, keep_own=True), spark, "links")
        mark = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if mark == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = mark
