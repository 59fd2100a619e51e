"""Generic operators against brute-force models, and quality checks on seeded bad data."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cadence.operators import (
                                dense_sequence,
                               first_per_key, insert_ignore, last_per_key,
                               upsert_last_wins)
from cadence.session import checkpoint_root


def test_dense_sequence_matches_a_sorted_enumeration(spark):
    rnd = random.Random(7)
    data = [(rnd.randrange(50), rnd.choice("abc")) for _ in range(500)]
    data += [(7, "a")] * 200  # a long run of identical rows
    df = spark.createDataFrame(data, "k int, v string").repartition(6)
    out = dense_sequence(df, "id", ["k", "v"], start=10).collect()
    assert sorted(r.id for r in out) == list(range(10, 10 + len(data)))
    by_id = sorted(out, key=lambda r: r.id)
    assert [(r.k, r.v) for r in by_id] == sorted(data)


def test_dense_sequence_stores_repeated_texts_compressed(spark):
    def stored() -> int:
        return sum(p.stat().st_size for p in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*") if p.is_file())

    text, before = "x" * 200, stored()
    out = dense_sequence(spark.range(20_000).select("id", F.lit(text).alias("text")), "n", ["id"])
    assert out.where((F.col("n") == F.col("id")) & (F.col("text") == text)).count() == 20_000
    assert stored() - before < 20_000 * len(text) / 4


def test_first_and_last_per_key_follow_the_order(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, None), (2, 5, "x")],
                               "k int, o int, v string")
    assert sorted(tuple(r) for r in first_per_key(df, ["k"], ["o"], ["v"]).collect()) == \
        [(1, "a"), (2, "x")]
    assert sorted(tuple(r) for r in last_per_key(df, ["k"], ["o"], ["v"]).collect()) == \
        [(1, "c"), (2, "x")]


def test_upsert_last_wins_is_idempotent(spark):
    stored = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, v string")
    incoming = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (3, "c", 1)],
                                     "k int, v string, o int")
    once = upsert_last_wins(stored, incoming, ["k"], ["o"]).select("k", "v")
    twice = upsert_last_wins(once, incoming, ["k"], ["o"]).select("k", "v")
    expected = [(1, "b"), (2, "keep"), (3, "c")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_insert_ignore_keeps_stored_rows(spark):
    stored = spark.createDataFrame([(1, "stored")], "k int, v string")
    incoming = spark.createDataFrame([(1, "new", 1), (2, "second", 2), (2, "first", 1)],
                                     "k int, v string, o int")
    assert [tuple(r) for r in insert_ignore(stored, incoming, ["k"], ["o"]).collect()] == \
        [(2, "first")]


def test_transitions_ignore_unknown_values(spark):
    from cadence.operators import count_transitions
    df = spark.createDataFrame([(1, 1, "free"), (1, 2, None), (1, 3, "paid"), (1, 4, "free")],
                               "u int, t long, level string")
    out = count_transitions(df, "u", "level", ["t"], F.col("t"),
                            {"up": ("free", "paid"), "down": ("paid", "free")}).collect()
    assert [(r.up, r.down, r.last_level) for r in out] == [(0, 1, "free")]


def test_broadcast_hint_needs_both_bounds(spark):
    import io
    from contextlib import redirect_stdout
    from cadence.operators import bounded_broadcast

    def hinted(df):
        buf = io.StringIO()
        with redirect_stdout(buf):
            df.join(spark.range(3).withColumnRenamed("id", "k"), "k").explain("extended")
        return "strategy=broadcast" in buf.getvalue()

    small = spark.createDataFrame([(1, "x" * 10), (2, "y")], "k long, v string")
    assert hinted(bounded_broadcast(small, max_rows=10, max_bytes=1000))
    assert not hinted(bounded_broadcast(small, max_rows=1, max_bytes=1000))
    assert not hinted(bounded_broadcast(small, max_rows=10, max_bytes=20))


def test_small_helpers(spark, tmp_path):
    from cadence.operators import (add_partition_columns, filter_non_empty, lookup_by_key, preview,
                                   project_rename, union_batches)
    from cadence.sources import scan_recursive
    df = spark.createDataFrame([(1, "a", 1_541_030_400_000), (2, "", 1_541_030_400_000),
                                (3, None, 0)], "k int, v string, ts long")
    assert project_rename(df, {"k": "key"}).columns == ["key"]
    assert [r.k for r in filter_non_empty(df, "v").collect()] == [1]
    assert [r.k for r in lookup_by_key(df, k=2, v="").collect()] == [2]
    parts = add_partition_columns(df).select("year", "month").collect()
    assert [(r.year, r.month) for r in parts] == [(2018, 11), (2018, 11), (1970, 1)]
    assert union_batches(df, df).count() == 6
    assert [r.k for r in preview(df, 2, [F.col("k").desc()]).collect()] == [3, 2]
    nested = tmp_path / "a" / "b"
    nested.mkdir(parents=True)
    (nested / "x.json").write_text('{"k": 1}\n')
    (tmp_path / "a" / "skip.txt").write_text('{"k": 2}\n')
    assert [r.k for r in scan_recursive(spark, str(tmp_path), schema="k int").collect()] == [1]


def test_broadcast_bound_counts_nested_values(spark):
    from cadence.operators import bounded_broadcast
    df = spark.range(1).select("id", F.array_repeat(F.struct(F.lit("name").alias("n")), 1000).alias("items"))
    assert bounded_broadcast(df, max_bytes=4000) is df
    assert bounded_broadcast(df, max_bytes=100_000) is not df


def test_anti_join_reads_only_the_incoming_range_of_the_stored_side(spark, tmp_path):
    from cadence.operators import join_anti
    spark.range(1000).selectExpr("id k", "id div 100 month").write.parquet(f"{tmp_path}/stored")
    stored = spark.read.parquet(f"{tmp_path}/stored")
    incoming = spark.createDataFrame([(450, 4), (470, 4), (2000, 4), (None, None)], "k long, month long")
    found = join_anti(incoming, stored, ["k"], within=["month"])
    assert {r.k for r in found.collect()} == {2000, None}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(month,4)" in plan and "LessThanOrEqual(month,4)" in plan
    nothing = incoming.where("k is null")
    assert join_anti(nothing, stored, ["k"], within=["month"]).count() == 1
