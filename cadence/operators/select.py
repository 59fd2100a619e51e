"""Projections, filters, keyed lookups and unions expressed as plain DataFrame calls.

Each is a projection or predicate that Catalyst pushes into the scan (column
pruning, ``PushedFilters``), so none of them costs a pass of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import utc_date


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Keep and rename columns: ``{"source": "target", ...}`` or a list of names to keep."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)


def filter_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither empty text nor null."""
    return df.where(F.col(column) != F.lit(""))


def lookup_by_key(df: DataFrame, **key: object) -> DataFrame:
    """Rows equal to every given key value (a conjunctive filter pushed into the scan)."""
    cond: Column | None = None
    for name, value in key.items():
        term = F.col(name) == F.lit(value)
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def add_partition_columns(df: DataFrame, ts_ms: str = "ts") -> DataFrame:
    """Add UTC ``year`` and ``month`` of an epoch-millisecond column, for partitioned writes."""
    day = utc_date(F.col(ts_ms))
    return df.withColumns({"year": F.year(day), "month": F.month(day)})


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable top-n instead of any ``n`` rows."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
