"""A set of star and staging tables kept in one catalog database.

The database lives at a caller-chosen location (shared storage on a cluster),
and its tables are managed Parquet tables, so ``TRUNCATE``, ``DROP`` and
partition replacement are plain Spark SQL.

Overwriting a table's files in place is not atomic.  An unpartitioned table is
therefore replaced by writing its new rows to a folder of their own and then
pointing the table at that folder, which is one change in the catalog: a write
that fails or stops midway leaves the earlier rows in place.  The earlier
folder stays until someone removes it.  Partitions are replaced when a write
commits.  The store assumes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from cadence import schemas
from cadence.session import scratch_dir


@contextmanager
def _dynamic_overwrite(spark: SparkSession):
    """Overwrite only the partitions a write produces, for the duration of the block."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@dataclass(frozen=True)
class TableSpec:
    """Columns and partition columns of one stored table."""

    schema: StructType
    partitioned_by: tuple[str, ...] = ()
    staging: bool = False


def _with_load_date(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("load_date", DateType(), True)])


# Tables of the bulk (warehouse) profile: typed staging plus five star tables.
WAREHOUSE_TABLES = {
    "staging_events": TableSpec(schemas.STAGING_EVENTS, staging=True),
    "staging_songs": TableSpec(schemas.STAGING_SONGS, staging=True),
    "songplays": TableSpec(schemas.SONGPLAYS),
    "users": TableSpec(schemas.USERS),
    "songs": TableSpec(schemas.SONGS),
    "artists": TableSpec(schemas.ARTISTS),
    "time": TableSpec(schemas.TIME),
}

# Tables of the daily profile: facts and time are partitioned by the load date.
DAILY_TABLES = {
    "staging_events": TableSpec(_with_load_date(schemas.EVENT_JSON), staging=True),
    "staging_songs": TableSpec(schemas.STAGING_SONGS, staging=True),
    "songplays": TableSpec(_with_load_date(schemas.SONGPLAYS), ("load_date",)),
    "users": TableSpec(schemas.USERS),
    "songs": TableSpec(schemas.SONGS),
    "artists": TableSpec(schemas.ARTISTS),
    "time": TableSpec(_with_load_date(schemas.TIME), ("load_date",)),
    # Every log file as it was when it was loaded, so a load can tell a file that hasn't come yet,
    # one that is loaded, and one that was delivered again.
    "loaded_files": TableSpec(StructType([
        StructField("load_date", DateType(), True), StructField("file", StringType(), True),
        StructField("length", LongType(), True), StructField("modified", TimestampType(), True),
        StructField("loaded_at", TimestampType(), True)])),
}

STAR_NAMES = ("songplays", "users", "songs", "artists", "time")

# Table property that tells which source files a staging table holds.
SOURCE_MARK = "cadence.source"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass
class Store:
    """Tables of one database; ``tables`` maps names to their specs."""

    spark: SparkSession
    database: str
    location: str | None = None
    tables: dict[str, TableSpec] = field(default_factory=lambda: dict(WAREHOUSE_TABLES))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    # -- definition -------------------------------------------------------
    def create_database(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    def _new_folder(self, table: str) -> str:
        home = self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")
        return f"{home}/{table}-{uuid.uuid4().hex[:12]}"

    def _point_at(self, table: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")

    def create_table(self, table: str) -> None:
        """Create the table if it is absent."""
        if self.spark.catalog.tableExists(self.name(table)):
            return
        spec = self.tables[table]
        parts = ""
        if spec.partitioned_by:
            parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in spec.partitioned_by) + ")"
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({_ddl(spec.schema)}) USING parquet{parts}")
        if not parts:  # the default folder stays empty, so the table can be dropped and created again
            self._point_at(table, self._new_folder(table))

    def prepare(self, keep: Sequence[str] = ()) -> None:
        """Create the database and all tables if absent; empty the staging tables only, but those in ``keep``."""
        self.create_database()
        for table, spec in self.tables.items():
            self.create_table(table)
            if spec.staging and table not in keep:
                self.truncate(table)

    def reset(self) -> None:
        """Drop every table and recreate it empty."""
        self.create_database()
        for table in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        for table in self.tables:
            self.create_table(table)

    def truncate(self, table: str) -> None:
        """Empty a table; it then holds no source any more."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} UNSET TBLPROPERTIES IF EXISTS ('{SOURCE_MARK}')")
        self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")

    def source(self, table: str) -> str | None:
        """The source that :meth:`mark_source` noted, if the table wasn't emptied since."""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").where(F.col("key") == SOURCE_MARK).first()
        return found["value"] if found else None

    def mark_source(self, table: str, source: str) -> None:
        """Note what the table's rows were read from."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('{SOURCE_MARK}' = '{source}')")

    # -- access -----------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def count(self, table: str) -> int:
        return self.read(table).count()

    def counts(self, names: Sequence[str] | None = None) -> DataFrame:
        """One row per table: (table, row_count), counted together in one job.

        The counts are computed when this is called, so the result reflects the
        tables at that moment even if they change later.
        """
        names = list(names or self.tables)
        parts = [self.read(n).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                 .select(F.lit(n).alias("table"), "row_count") for n in names]
        rows = [tuple(r) for r in reduce(DataFrame.unionByName, parts).collect()]
        order = {n: i for i, n in enumerate(names)}
        rows.sort(key=lambda r: order[r[0]])
        return self.spark.createDataFrame(rows, "table string, row_count bigint")

    def columns(self, table: str) -> list[str]:
        return list(self.tables[table].schema.names)

    # -- writes -----------------------------------------------------------
    def _stage(self, df: DataFrame, label: str) -> DataFrame:
        path = scratch_dir(self.spark, f"{self.database}-{label}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows, matching columns to the table by name."""
        df.select(*self.columns(table)).write.insertInto(self.name(table))

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace the table's whole contents; ``df`` may read the table itself.

        A partitioned table loses the partitions that ``df`` has no rows for.
        """
        columns = self.tables[table].partitioned_by
        if columns:
            if len(columns) > 1:
                raise ValueError(f"{table} has several partition columns")
            old = [r[0] for r in self.read(table).select(*columns).distinct().collect()]
            self.replace_partitions(df, table, old, columns[0])
            return
        folder = self._new_folder(table)
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.tables[table].schema.fields]).write.parquet(folder)
        self._point_at(table, folder)

    def write_partitions(self, df: DataFrame, table: str) -> None:
        """Replace the partitions that ``df`` has rows for; it may read them itself."""
        with _dynamic_overwrite(self.spark):
            df.select(*self.columns(table)).write.insertInto(self.name(table), overwrite=True)

    def replace_partitions(self, df: DataFrame, table: str, values: Sequence[object],
                           column: str = "load_date") -> None:
        """Replace the partitions ``column = v`` for each ``v`` in ``values``.

        Rows are computed and staged first; partitions among ``values`` that
        receive no rows are dropped, so a re-run that yields nothing leaves
        nothing behind.
        """
        staged = self._stage(df.select(*self.columns(table)), table)
        present = {r[0] for r in staged.select(column).distinct().collect()}
        self.write_partitions(staged, table)
        for v in values:
            if v not in present:
                literal = "null" if v is None else f"'{v.isoformat() if isinstance(v, dt.date) else v}'"
                self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION (`{column}` = {literal})")

    def max_value(self, table: str, column: str, where=None) -> int | None:
        df = self.read(table)
        if where is not None:
            df = df.where(where)
        return df.agg(F.max(column)).first()[0]
