"""Row-multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

INPUT_TABLES = ["song_records", "activity_log", "activity_csv", "known_users"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, float_digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def normalise(rows, drop: set[int] = frozenset(), float_digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for i, v in enumerate(r) if i not in drop)
                   for r in rows)


def compare(spark_df, root: str, sql: str, ignore: tuple[str, ...] = (),
            float_digits: int = 6) -> tuple[bool, str]:
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(root, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: spark {s_cols} vs sql {d_cols}"
    drop = {i for i, c in enumerate(s_cols) if c in ignore}
    a, b = normalise(s_rows, drop, float_digits), normalise(d_rows, drop, float_digits)
    if a == b:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return False, (f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; "
                   f"only spark: {only_s}; only sql: {only_d}")
