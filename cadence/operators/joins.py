"""Equi-joins between facts and catalogue dimensions.

All joins here are equi-joins; null keys never match.  A dimension is
broadcast only after its row count and byte size have been checked against
bounds; each task adds up its own rows, so only two numbers per task move.
Beyond the bound the join stays a shuffle join, and adaptive execution may
still turn it into a broadcast from measured sizes or split skewed partitions
(hit songs take a visible share of all plays).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# Largest dimension that is broadcast to every task: a row bound and a byte bound.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    def width(name: str, kind: DataType) -> Column:
        if isinstance(kind, (ArrayType, MapType, StructType)):  # as long as its text, about
            return F.coalesce(F.octet_length(F.to_json(name)), F.lit(0))
        return F.coalesce(F.octet_length(name), F.lit(0)) if isinstance(kind, (StringType, BinaryType)) else F.lit(8)

    widths = [width(f.name, f.dataType) for f in df.schema.fields]
    return reduce(lambda a, b: a + b, widths, F.lit(0))


def bounded_broadcast(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when ``df`` provably has at most ``max_rows`` rows and ``max_bytes`` bytes.

    ``df`` is counted where it lies, so give it stored or cheap.  ``max_rows=None``
    or 0 switches the hint off.
    """
    if not max_rows:
        return df
    probe = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.sum(_row_bytes(df)).alias("bytes")).first()
    if probe["rows"] <= max_rows and (probe["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def join_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
            how: str = "inner", broadcast_rows: int | None = None) -> DataFrame:
    """Join on ``left[a] == right[b]`` for every ``(a, b)`` pair (exact, null never matches)."""
    if broadcast_rows:
        right = bounded_broadcast(right, broadcast_rows)
    cond: Column | None = None
    for a, b in pairs:
        term = left[a] == right[b]
        cond = term if cond is None else cond & term
    return left.join(right, cond, how)


def join_anti(incoming: DataFrame, existing: DataFrame, keys: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``existing`` (null keys are kept).

    ``within`` names columns of both sides that equal keys agree on.  Only rows of ``existing`` inside
    the incoming range of each are read, so files and row groups outside are skipped by their
    statistics.  ``incoming`` is then read once more for its ranges: give it stored.
    """
    if within:
        ranges = incoming.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in within for f in (F.min, F.max)]).first()
        for c in within:
            existing = existing.where(F.col(c).between(F.lit(ranges[f"{c}_min"]), F.lit(ranges[f"{c}_max"])))
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def first_match_lookup(lookup: DataFrame, keys: Sequence[str], pick: Sequence[str],
                       order_by: Sequence[str]) -> DataFrame:
    """Reduce a lookup to one row per key (the smallest by ``order_by``).

    Joining plays to this result never multiplies a play, which is what a
    client-side "first hit or nulls" probe per row does — expressed as one
    aggregation plus one left join instead of a query per row.
    """
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c).alias(f"_v_{c}") for c in pick])
    reduced = lookup.groupBy(*keys).agg(F.min(packed).alias("_m"))
    return reduced.select(*keys, *[F.col(f"_m._v_{c}").alias(c) for c in pick])
