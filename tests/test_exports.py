"""Stored and exported fact tables hold exactly the rows of the queries that they are made from."""

from __future__ import annotations

import json
import re
from collections import Counter

from cadence.plans import late_songs, privacy, queries, star
from cadence.plans.inputs import Inputs
from cadence.sources import Store


def bag(df, *leave_out: str) -> Counter:
    return Counter(tuple(r) for r in df.drop(*leave_out).collect())


def test_plays_without_a_song_are_not_dealt_by_their_missing_id(spark, data_dir):
    i = Inputs(spark, str(data_dir / "sf0.001"))
    plan = star.songplays_flat(i.activity_log, i.song_records, i.known_users)._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Join LeftOuter, \(+(\w+)#", plan)
    assert len(keys) == 2 and not {"song_id", "_song_id", "artist_id", "_artist_id"} & set(keys)


def test_loaded_plays_are_not_stored_a_second_time(spark, data_dir, tmp_root, monkeypatch):
    i = Inputs(spark, str(data_dir / "sf0.001"))
    copies = []
    monkeypatch.setattr(late_songs, "stage", lambda df, label: copies.append(label) or df)
    store = Store(spark, "plays_stored_once", f"{tmp_root}/db", dict(late_songs.TABLES))
    late_songs.load_plays(store, i.activity_log, i.song_records)
    assert copies == [] and store.count("songplays") == star.plays(i.activity_log).count()


def test_user_exports_hold_every_row_and_are_replaced(spark, tmp_root):
    # made-up rows for the test
    log = spark.createDataFrame([("1", "a\n", None), ("1", "a\n", None), ("2", "b", 1.5), ("", "c", 2.0), (None, "d", 3.0)],
                                "userId string, `odd.name` string, value double")
    known = spark.createDataFrame([(2, "B"), (3, "C")], "user_id long, name string")
    asked = spark.createDataFrame([(1,), (1,), (2,), (None,)], "user_id int")
    tables = {"log": (log, "userId"), "known": (known, "user_id")}
    counts = {(1, "log", 2), (1, "known", 0), (2, "log", 1), (2, "known", 1)}
    assert {tuple(r) for r in privacy.export_users(asked, tables, tmp_root).collect()} == counts

    def held(user):
        lines = [json.loads(r.value) for r in spark.read.text(f"{tmp_root}/user_id={user}").collect()]
        return [line["row"] for line in lines if line["row"] and line["table"] == "log"]

    assert held(1) == [{"userId": "1", "odd.name": "a\n", "value": None}] * 2
    tables["log"] = (log.where("userId = '2'"), "userId")
    again = privacy.export_users(asked.where("user_id = 1"), tables, tmp_root)
    assert {tuple(r) for r in again.collect()} == {(1, "log", 0), (1, "known", 0)}
    assert held(1) == [] and len(held(2)) == 1


def test_requested_users_are_sent_to_the_tables(spark, tmp_root, monkeypatch):
    plans = []

    def union(*lines, put=privacy.union_batches):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in lines)
        return put(*lines)

    monkeypatch.setattr(privacy, "union_batches", union)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a request list that looks large to Spark
    try:
        log = spark.createDataFrame([("1", "a"), ("2", "b")], "userId string, value string")
        found = privacy.export_users(spark.createDataFrame([(1,)], "user_id int"), {"log": (log, "userId")}, tmp_root)
        assert [tuple(r) for r in found.collect()] == [(1, "log", 1)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans[1] and "SortMergeJoin" not in plans[1]
