"""Deduplication and upsert by key, driven by an explicit arrival order.

"First" and "last" are always defined by a caller-supplied total order, never by
file listing order.  Every operator here is a single ``groupBy`` whose
aggregates (``min``/``max`` of a struct that leads with the order columns) are
combined map-side before the shuffle, so a key that holds a large share of the
rows is reduced to one row per task before it moves; no window or per-key
collection is involved.

Struct comparison in Spark is lexicographic with null lowest, which is the
"nulls first" tie rule the service's dimension loads use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``SELECT DISTINCT`` over whole rows (nulls equal); a key may still repeat."""
    return (df.select(*columns) if columns else df).distinct()


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that together tell different values of ``columns`` apart; nulls are equal.

    Grouping by them instead of the columns keeps long rows out of the shuffle and the tasks' memory.
    """
    values = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]  # a hash alone skips nulls
    return [F.xxhash64(F.lit(seed), *values).alias(f"_digest_{seed}") for seed in (1, 2)]


def distinct_narrow(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` of each distinct whole row; the other columns are compared by their digest."""
    others = [c for c in df.columns if c not in keep]
    return df.select(*keep, *row_digest(others)).distinct().select(*keep)


def _pick(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
          values: Sequence[str], agg) -> DataFrame:
    order = _cols(order_by)
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(v).alias(v) for v in values])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values])


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that sorts first by ``order_by``.

    Ties on ``order_by`` are broken by the value columns themselves, so the
    result is deterministic.
    """
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    return _pick(df, keys, order_by, values, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                 values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that sorts last by ``order_by``."""
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    return _pick(df, keys, order_by, values, F.max)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                   values: Sequence[str] | None = None) -> DataFrame:
    """Top-1 per key by descending ``order_by`` (the "latest row wins" rule)."""
    return last_per_key(df, keys, order_by, values)


def insert_ignore(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                  order_by: Sequence[str | Column]) -> DataFrame:
    """Insert-if-absent: stored rows win; otherwise the first arrival per key.

    Returns the rows to append (keys not stored yet), deduplicated by key.
    """
    fresh = first_per_key(incoming, keys, order_by, [c for c in target.columns if c not in keys])
    return fresh.join(target.select(*keys), list(keys), "left_anti").select(*target.columns)


def upsert_columns(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                   update: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keyed merge: listed columns come from the last arrival, the rest from the first.

    Stored rows count as arriving before every incoming row, so a stored key
    keeps its non-updated columns and takes ``update`` from its last incoming
    row (even when that value is null).  Incoming rows with a null key are left
    out.  Returns the whole merged table.
    """
    kept = [c for c in target.columns if c not in keys and c not in update]
    order = [o.alias(f"_o{i}") for i, o in enumerate(_cols(order_by))]
    fresh = (incoming.dropna(subset=list(keys)).groupBy(*keys)
             .agg(F.min(F.struct(*order, *kept)).alias("_first"), F.max(F.struct(*order, *update)).alias("_last"))
             .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in kept],
                     *[F.col(f"_last.{c}").alias(c) for c in update]))
    stored = F.col("t._stored").isNotNull()
    has_new = F.col("n._new").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(stored, F.col(f"t.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
    target_marked = target.withColumn("_stored", F.lit(True))
    fresh_marked = fresh.withColumn("_new", F.lit(True))
    merged = target_marked.alias("t").join(fresh_marked.alias("n"), list(keys), "full_outer")
    return merged.select(*out)


def upsert_last_wins(target: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                     order_by: Sequence[str | Column]) -> DataFrame:
    """Keyed overwrite: the last arriving row per key replaces any earlier one.

    Stored rows arrive before all incoming rows.  Loading the same rows twice
    changes nothing.
    """
    values = [c for c in incoming.columns
              if c not in keys and (target is None or c in target.columns)]
    order = _cols(order_by)
    staged = incoming.select(*keys, *values, F.lit(1).alias("_batch"),
                             *[o.alias(f"_k{i}") for i, o in enumerate(order)])
    if target is not None:
        old = target.select(*keys, *values, F.lit(0).alias("_batch"),
                            *[F.lit(None).cast(staged.schema[f"_k{i}"].dataType).alias(f"_k{i}")
                              for i in range(len(order))])
        staged = old.unionByName(staged)
    return last_per_key(staged, keys, ["_batch", *[f"_k{i}" for i in range(len(order))]], values)
