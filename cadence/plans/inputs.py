"""Access to the service's input tables stored as Parquet under one folder.

The folder holds ``song_records``, ``activity_log``, ``activity_csv`` and
``known_users`` as ``<name>.parquet``.  Each is read with its declared schema,
so only the columns a plan uses are scanned and filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cadence import schemas

INPUT_SCHEMAS = {
    "song_records": schemas.SONG_RECORDS,
    "activity_log": schemas.ACTIVITY_LOG,
    "activity_csv": schemas.ACTIVITY_CSV,
    "known_users": schemas.KNOWN_USERS,
}


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Inputs:
    """Lazily opened input tables of one folder."""

    spark: SparkSession
    root: str

    @property
    def song_records(self) -> DataFrame:
        return read_input(self.spark, self.root, "song_records")

    @property
    def activity_log(self) -> DataFrame:
        return read_input(self.spark, self.root, "activity_log")

    @property
    def activity_csv(self) -> DataFrame:
        return read_input(self.spark, self.root, "activity_csv")

    @property
    def known_users(self) -> DataFrame:
        return read_input(self.spark, self.root, "known_users")
