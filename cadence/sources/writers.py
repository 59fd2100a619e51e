"""Writers: Parquet folders, quoted CSV, JDBC, tables grouped by a key.

Writes are plain DataFrame writes, so every task writes its own files in
parallel.  Partitioned writes first rebalance rows on the partition columns
(adaptive execution splits a skewed partition value into several tasks),
which keeps one task per output folder without producing a file per task and
per folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cadence.sources.folders import locate, write_folders


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a Parquet folder (replacing it by default); return the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = False, many_folders: bool = False) -> str:
    """Write Parquet partitioned by ``by`` (one folder level per column).

    By default rows are rebalanced on the partition columns, so task sizes
    follow the data volume and a large partition value is split over several
    tasks — the right layout for big fact tables with few folders.  For a
    table with many small folders (one per artist, say) set ``many_folders``: each
    folder gets one file, written by a task directly; a write that fails
    leaves an output without Spark's success marker.  ``dynamic`` replaces only the
    partitions present in ``df`` instead of the whole folder.
    """
    place = locate(df.sparkSession, path) if many_folders and mode == "overwrite" and not dynamic else None
    if place:
        empty = df.sparkSession.createDataFrame([], df.schema).write.mode(mode).partitionBy(*by)
        (empty.option("partitionOverwriteMode", "static")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path))
        write_folders(df, *place, by)
        return path
    # set on the write itself, so a session default can't keep partitions that are gone from df
    (df.hint("rebalance", *by).write.mode(mode).partitionBy(*by)
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path))
    return path


def write_csv_quoted(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write CSV with a header line and every field quoted, embedded quotes doubled.

    Leading and trailing spaces are kept.  Each task writes its own part file
    (each with the header), so the export is produced in parallel.
    """
    (df.write.mode(mode)
     .option("header", "true").option("quoteAll", "true")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""')
     .csv(path))
    return path


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 10_000, num_partitions: int | None = None,
               properties: dict[str, str] | None = None) -> None:
    """Write rows to a relational table over JDBC in batches, one connection per task.

    The tasks fill a table of their own; one transaction then moves its rows to ``table``, which
    ``overwrite`` empties in the same transaction and ``append`` keeps.  A write that fails leaves
    ``table`` as it was.  ``table`` is created if it is absent; otherwise it keeps its
    definition and must have the columns of ``df``.  ``num_partitions`` caps the
    number of concurrent connections.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be overwrite or append")
    out = df.coalesce(num_partitions) if num_partitions else df
    props = {"batchsize": str(batch_size)}
    props.update(properties or {})
    incoming = f"{table}_{uuid.uuid4().hex[:12]}"
    spark = df.sparkSession
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    columns = ", ".join(quote(c) for c in df.columns)
    spark.createDataFrame([], df.schema).write.jdbc(url, incoming, properties=props)
    try:
        out.write.jdbc(url, incoming, mode="append", properties=props)
        spark.createDataFrame([], df.schema).write.jdbc(url, table, mode="append", properties=props)
        _transaction(spark, url, props, [*([f"DELETE FROM {table}"] if mode == "overwrite" else []),
                                         f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {incoming}"])
    finally:
        _transaction(spark, url, props, [f"DROP TABLE {incoming}"])


def _transaction(spark: SparkSession, url: str, properties: dict[str, str], statements: Sequence[str]) -> None:
    """Run SQL statements in a database: all of them, or none."""
    jvm = spark._jvm
    given = jvm.java.util.Properties()
    for key, value in properties.items():
        given.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, given)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def write_clustered(df: DataFrame, table: str, key: str, sort_by: Sequence[str],
                    files: int | None = None) -> str:
    """Store ``df`` grouped by ``key`` and sorted by ``sort_by`` within it, under the name ``table``.

    Rows are range-partitioned by key and sort order, so a key's rows lie in one file or, for a
    hot key, in neighbouring ones, however many tasks write.  A lookup on the key skips the other
    files and row groups by their min/max statistics.  ``table`` is a view: each call writes a new
    stored table and then points the view at it, so a failed write leaves the earlier rows in
    place.  Earlier stored tables (``<table>_<id>``) stay until someone drops them.
    """
    order = [key, *[c for c in sort_by if c != key]]
    spread = df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order)
    stored = f"{table.removesuffix('`')}_{uuid.uuid4().hex[:12]}{'`' if table.endswith('`') else ''}"
    spread.sortWithinPartitions(*order).write.format("parquet").saveAsTable(stored)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {stored}")
    return table
