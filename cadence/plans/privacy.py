"""Answers to users' requests about their personal data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators import bounded_broadcast, union_batches


def export_users(requested: DataFrame, tables: Mapping[str, tuple[DataFrame, str]], out: str) -> DataFrame:
    """Write every row held about each requested user to ``out/user_id=<id>`` as JSON lines; count them.

    ``requested`` has a column ``user_id``; repeats and nulls in it don't matter.  ``tables`` maps a
    name to a table and its column of user ids, compared as integers.  A line holds the table's name
    and a row with all its columns, nulls included.  Each export starts from one line without a row
    per table, so that exporting a user again replaces the earlier files even if nothing is held
    about them any more; other users' exports stay.  Returns ``user_id``, ``table`` and ``row_count``.
    """
    spark = requested.sparkSession
    users = requested.select(F.col("user_id").cast("int").alias("user_id")).dropna().distinct()

    def line(name: str, row: Column) -> Column:
        return F.concat(F.lit(f'{{"table":"{name}","row":'), row, F.lit("}")).alias("value")

    # sent to the tasks, so the tables' rows stay where they are and only requested ones become text
    wanted = bounded_broadcast(users.withColumnRenamed("user_id", "_user"))
    lines = []
    for name, (table, column) in tables.items():
        row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in table.columns]), {"ignoreNullFields": "false"})
        held = table.withColumn("_user", F.expr(f"try_cast(`{column}` as int)")).join(wanted, "_user", "left_semi")
        lines += [users.select("user_id", line(name, F.lit("null"))), held.select(F.col("_user").alias("user_id"), line(name, row))]
    (union_batches(*lines).hint("rebalance", "user_id").write.mode("overwrite").partitionBy("user_id")
     .option("partitionOverwriteMode", "dynamic").text(out))

    written = spark.read.schema("value string, user_id int").text(out).join(users, "user_id", "left_semi")
    return written.groupBy("user_id", F.get_json_object("value", "$.table").alias("table")).agg(
        F.count(F.get_json_object("value", "$.row")).alias("row_count"))
