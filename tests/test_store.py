"""Catalog-backed store: preparation, reset, staged replacement and partition replacement."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from cadence.plans import late_songs
from cadence.sources import DAILY_TABLES, WAREHOUSE_TABLES, Store
from tests.test_edge_cases import DAY, events_df, songs_df


def new_store(spark, tmp_root, tables):
    name = f"t_{uuid.uuid4().hex[:8]}"
    return Store(spark, name, f"{tmp_root}/{name}", dict(tables))


def test_prepare_creates_empty_tables_and_keeps_star_rows(spark, tmp_root):
    store = new_store(spark, tmp_root, WAREHOUSE_TABLES)
    store.prepare()
    store.prepare()
    assert {r.table: r.row_count for r in store.counts().collect()} == \
        {t: 0 for t in WAREHOUSE_TABLES}
    store.append(spark.createDataFrame([(1, "Ann", "Lee", "F", "free")], store.tables["users"].schema),
                 "users")
    store.append(spark.createDataFrame([("SO1", "T", 1.0, 2000, 1, "AR1", "A", None, None, "")],
                                       store.tables["staging_songs"].schema), "staging_songs")
    store.prepare()
    assert store.count("users") == 1 and store.count("staging_songs") == 0


def test_reset_recreates_declared_columns(spark, tmp_root):
    store = new_store(spark, tmp_root, WAREHOUSE_TABLES)
    store.prepare()
    store.append(spark.createDataFrame([(1, "Ann", "Lee", "F", "free")], store.tables["users"].schema),
                 "users")
    store.reset()
    widths = {t: len(store.read(t).columns) for t in WAREHOUSE_TABLES}
    assert widths == {"staging_events": 18, "staging_songs": 10, "songplays": 9, "users": 5,
                      "songs": 5, "artists": 5, "time": 7}
    assert all(store.count(t) == 0 for t in WAREHOUSE_TABLES)


def test_replace_computes_rows_before_touching_the_table(spark, tmp_root):
    from pyspark.sql import functions as F
    store = new_store(spark, tmp_root, WAREHOUSE_TABLES)
    store.prepare()
    schema = store.tables["songs"].schema
    store.append(spark.createDataFrame([("SO1", "Old", "AR1", 1999, 1.0)], schema), "songs")
    failing = spark.createDataFrame([("SO2", "x", "AR1", 2000, 2.0)], schema).withColumn(
        "year", F.expr("assert_true(false, 'bad rows')").cast("int"))
    with pytest.raises(Exception):
        store.replace(failing, "songs")
    assert [r.title for r in store.read("songs").collect()] == ["Old"]
    store.replace(spark.createDataFrame([("SO3", "New", "AR1", 2001, 3.0)], schema), "songs")
    assert [r.title for r in store.read("songs").collect()] == ["New"]


def test_partition_replacement_touches_only_given_dates(spark, tmp_root):
    store = new_store(spark, tmp_root, DAILY_TABLES)
    store.prepare()
    schema = store.tables["time"].schema
    d1, d2 = dt.date(2018, 11, 1), dt.date(2018, 11, 2)
    ts = dt.datetime(2018, 11, 1, 1)
    rows = [(ts, 1, 1, 44, 11, 2018, 4, d1), (ts, 2, 1, 44, 11, 2018, 4, d2)]
    store.replace_partitions(spark.createDataFrame(rows, schema), "time", [d1, d2])
    store.replace_partitions(spark.createDataFrame(rows[:1], schema), "time", [d1])
    assert sorted(r.load_date for r in store.read("time").collect()) == [d1, d2]
    store.replace_partitions(spark.createDataFrame([], schema), "time", [d2])
    assert [r.load_date for r in store.read("time").collect()] == [d1]


def test_star_constraints_report_seeded_problems(spark, tmp_root):
    from cadence.plans.jobs import RELATIONAL_TABLES, star_constraints
    store = new_store(spark, tmp_root, RELATIONAL_TABLES)
    store.prepare()
    t = dt.datetime(2018, 11, 1, 1)
    store.append(spark.createDataFrame([(1, "Ann", "Lee", "F", "free"), (1, "Ann", "Lee", "F", "paid")],
                                       store.tables["users"].schema), "users")
    store.append(spark.createDataFrame([("SO1", "T", "AR1", 2000, 1.0)], store.tables["songs"].schema),
                 "songs")
    store.append(spark.createDataFrame([("AR1", "A", "", None, None)], store.tables["artists"].schema),
                 "artists")
    store.append(spark.createDataFrame([(t, 1, 1, 44, 11, 2018, 3)], store.tables["time"].schema),
                 "time")
    facts = [(1, t, 1, "free", "SO1", "AR1", 1, "x", "y"),
             (2, t, 1, "premium", "SO9", None, 1, "x", "y")]
    store.append(spark.createDataFrame(facts, store.tables["songplays"].schema), "songplays")
    problems = " | ".join(star_constraints(store))
    assert "users.user_id" in problems
    assert "songplays.song_id: 1 rows" in problems
    assert "songplays.level: 1 values" in problems
    assert "artist_id" not in problems  # a null reference is not an orphan
    only_old = " | ".join(star_constraints(store, facts_from_id=3))
    assert "songplays" not in only_old and "users.user_id" in only_old


def test_star_constraints_report_ids_times_and_song_artists(spark, tmp_root):
    from cadence.plans.jobs import RELATIONAL_TABLES, star_constraints
    store = new_store(spark, tmp_root, RELATIONAL_TABLES)
    store.prepare()
    store.append(spark.createDataFrame([("SO1", "T", "AR9", 2000, 1.0)], store.tables["songs"].schema), "songs")
    facts = [(1, None, None, "free", None, None, 1, "x", "y"), (1, None, None, "free", None, None, 1, "x", "y")]
    store.append(spark.createDataFrame(facts, store.tables["songplays"].schema), "songplays")
    problems = " | ".join(star_constraints(store))
    for expected in ("songplays.songplay_id: 2 rows break its primary_key", "songplays.start_time: 2 rows break its not_null",
                     "songs.artist_id: 1 rows break its foreign_key"):
        assert expected in problems


def test_replace_leaves_no_old_partition_whatever_the_session_overwrites(spark, tmp_root):
    store = new_store(spark, tmp_root, DAILY_TABLES)
    store.prepare()
    ts = dt.datetime(2018, 11, 1, 1)
    row = ts, 1, 1, 44, 11, 2018, 4
    old = [(*row, dt.date(2018, 11, 1)), (*row, dt.date(2018, 11, 2)), (*row, None)]
    store.append(spark.createDataFrame(old, store.tables["time"].schema), "time")
    for mode in ("dynamic", "static"):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        try:
            store.replace(store.read("time").where("load_date = '2018-11-02'"), "time")
        finally:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        assert [r.load_date for r in store.read("time").collect()] == [dt.date(2018, 11, 2)]


def test_a_replacement_that_stops_midway_keeps_the_rows_and_tables_can_be_reset(spark, tmp_root):
    store = new_store(spark, tmp_root, WAREHOUSE_TABLES)
    store.prepare()
    rows = spark.range(100).selectExpr("id user_id", "'Ann' first_name", "'Lee' last_name", "'F' gender", "'free' level")
    store.replace(rows, "users")
    # the first of two tasks writes its rows before the second one fails
    broken = rows.repartitionByRange(2, "user_id").selectExpr("user_id", "first_name", "last_name", "gender",
                                                              "if(user_id < 99, level, raise_error('made to fail')) level")
    with pytest.raises(Exception, match="made to fail"):
        store.replace(broken, "users")
    assert store.count("users") == 100
    store.replace(store.read("users").where("user_id < 7"), "users")  # a table may be replaced from itself
    store.append(rows.limit(1), "users")
    assert store.count("users") == 8
    store.reset()
    assert store.count("users") == 0


def test_late_songs_are_filled_in_once(spark, tmp_root):
    songs = songs_df(spark, [dict(song_id="SO5"), dict(song_id="SO1", title="U")])
    log = events_df(spark, [dict(song="T", artist="A", length=100.0, ts=DAY), dict(song="U", artist="A", length=100.0, ts=DAY + 1),
                            dict(song="?", artist="A", length=100.0, ts=DAY + 40 * 86_400_000), dict(ts=DAY + 2)])
    store = new_store(spark, tmp_root, late_songs.TABLES)
    late_songs.load_plays(store, log, songs.where("song_id = 'SO5'"))
    late_songs.load_plays(store, log, songs.where("song_id = 'SO5'"))

    def facts():
        return [(r.songplay_id, r.song_id) for r in store.read("songplays").orderBy("songplay_id").collect()]

    first = ["SO5", None, None, None]
    assert facts() == list(enumerate(first * 2, 1))
    more = songs.unionByName(songs_df(spark, [dict(song_id="SO0")]))  # a smaller id for a fact that has one
    for _ in range(2):
        late_songs.fill_late_songs(store, more)
        assert facts() == list(enumerate(["SO5", "SO1", None, None] * 2, 1))
