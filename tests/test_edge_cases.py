"""Hand-built edge cases for the star rules, time parts, serving tables and joins.

Names, titles and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from cadence import schemas
from cadence.plans import serving, star
from cadence.plans import reports

DAY = 1_541_030_400_000  # 2018-11-01 00:00:00 UTC in epoch milliseconds


def event(**kw):
    base = dict(artist=None, auth="Logged In", firstName="Ann", gender="F", itemInSession=0,
                lastName="Lee", length=None, level="free", location="Town, ST", method="PUT",
                page="NextSong", registration=1.5e12, sessionId=1, song=None, status=200,
                ts=DAY, userAgent='"Agent"', userId="1", source_file="log_data/a.json")
    base.update(kw)
    return base


def events_df(spark, rows):
    return spark.createDataFrame([Row(**event(**r)) for r in rows], schemas.ACTIVITY_LOG)


def song(**kw):
    base = dict(song_id="SO1", title="T", duration=100.0, year=2000, num_songs=1,
                artist_id="AR1", artist_name="A", artist_latitude=None, artist_longitude=None,
                artist_location="", source_file="song_data/a.json")
    base.update(kw)
    return base


def songs_df(spark, rows):
    return spark.createDataFrame([Row(**song(**r)) for r in rows], schemas.SONG_RECORDS)


def known_df(spark, rows):
    return spark.createDataFrame(rows, schemas.KNOWN_USERS)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ---------------------------------------------------------------------------
# users

def test_user_rules_on_a_renamed_user_who_upgrades(spark):
    ev = events_df(spark, [
        dict(firstName="Ann", level="free", ts=DAY, itemInSession=0, song="s", artist="a"),
        dict(firstName="Anne", level="paid", ts=DAY + 1000, itemInSession=1, song="s", artist="a"),
    ])
    cols = ("user_id", "first_name", "level")
    assert rows(star.users_latest_play(ev), *cols) == [(1, "Anne", "paid")]
    assert rows(star.users_upsert_level(ev, known_df(spark, [])), *cols) == [(1, "Ann", "paid")]
    assert rows(star.users_distinct_rows(ev), *cols) == [(1, "Ann", "free"), (1, "Anne", "paid")]
    assert len(rows(star.users_new_only(ev, known_df(spark, [])), *cols)) == 2


def test_user_with_only_home_pages_is_absent(spark):
    ev = events_df(spark, [dict(page="Home", userId="5"), dict(userId="1", song="s", artist="a")])
    assert rows(star.users_distinct_rows(ev), "user_id") == [(1,)]


def test_stored_user_takes_a_null_last_level(spark):
    ev = events_df(spark, [dict(level="paid", ts=DAY), dict(level=None, ts=DAY + 5)])
    known = known_df(spark, [(1, "Stored", "Name", "F", "free")])
    out = star.users_upsert_level(ev, known).collect()
    assert [(r.first_name, r.level) for r in out] == [("Stored", None)]


def test_new_only_never_updates_a_stored_user(spark):
    ev = events_df(spark, [dict(userId="1", level="paid"), dict(userId="2")])
    known = known_df(spark, [(1, "Ann", "Lee", "F", "free")])
    assert rows(star.users_new_only(ev, known), "user_id") == [(2,)]


# ---------------------------------------------------------------------------
# songs, artists and joins

def test_song_and_artist_dimensions_on_repeats(spark):
    sr = songs_df(spark, [
        dict(song_id="SO1", source_file="f1", artist_location="X"),
        dict(song_id="SO1", source_file="f2", year=1999, artist_location="Y"),
    ])
    assert len(star.songs_all_rows(sr).collect()) == 2
    assert rows(star.songs_first_per_id(sr), "song_id", "year") == [("SO1", 2000)]
    assert len(star.artists_distinct_rows(sr).collect()) == 2
    assert rows(star.artists_first_per_id(sr), "artist_id", "location") == [("AR1", "X")]


def test_join_rules_on_shared_titles(spark):
    sr = songs_df(spark, [
        dict(song_id="SO1", title="T", artist_id="AR1", artist_name="A", duration=100.0),
        dict(song_id="SO2", title="T", artist_id="AR2", artist_name="B", duration=100.0),
    ])
    ev = events_df(spark, [dict(song="T", artist="A", length=100.0)])
    assert len(star.title_join_rows(ev, sr).collect()) == 2
    assert len(star.title_artist_rows(ev, sr).collect()) == 1
    assert len(star.three_key_rows(ev, sr).collect()) == 1
    assert rows(star.first_match_rows(ev, sr), "song_id") == [("SO1",)]


def test_three_key_multiplies_but_first_match_picks_smallest_id(spark):
    sr = songs_df(spark, [dict(song_id="SO9", artist_id="AR1"), dict(song_id="SO3", artist_id="AR1")])
    ev = events_df(spark, [dict(song="T", artist="A", length=100.0)])
    assert len(star.three_key_rows(ev, sr).collect()) == 2
    assert rows(star.first_match_rows(ev, sr), "song_id") == [("SO3",)]


def test_unknown_and_null_titles(spark):
    sr = songs_df(spark, [dict()])
    ev = events_df(spark, [dict(song="Nope", artist="A", length=100.0),
                           dict(song=None, artist="A", length=100.0, itemInSession=1)])
    assert star.title_join_rows(ev, sr).count() == 0
    assert star.title_artist_rows(ev, sr).count() == 0
    assert rows(star.three_key_rows(ev, sr), "song_id") == [(None,), (None,)]
    assert rows(star.first_match_rows(ev, sr), "song_id") == [(None,), (None,)]


def test_duration_must_match_exactly_for_three_keys(spark):
    sr = songs_df(spark, [dict(duration=100.00001)])
    ev = events_df(spark, [dict(song="T", artist="A", length=100.0)])
    assert star.title_artist_rows(ev, sr).count() == 1
    assert rows(star.three_key_rows(ev, sr), "song_id") == [(None,)]


def test_dense_fact_ids_follow_event_order(spark):
    sr = songs_df(spark, [dict()])
    ev = events_df(spark, [dict(song="T", artist="A", length=100.0, ts=DAY + 30 - i, itemInSession=i)
                           for i in range(30)])
    out = star.songplays_three_key_left(ev, sr).orderBy("songplay_id").collect()
    assert [r.songplay_id for r in out] == list(range(30))
    fm = star.songplays_first_match(ev, sr).orderBy("songplay_id").collect()
    assert [r.songplay_id for r in fm] == list(range(1, 31))
    assert [r.start_time for r in fm] == sorted(r.start_time for r in fm)


# ---------------------------------------------------------------------------
# time

def test_millisecond_and_second_time_dimensions(spark):
    ev = events_df(spark, [dict(ts=1541200000796), dict(ts=1541200000001)])
    ms = star.time_sunday_weekday(ev).collect()
    assert sorted(r.start_time for r in ms) == [dt.datetime(2018, 11, 2, 23, 6, 40, 1000),
                                                 dt.datetime(2018, 11, 2, 23, 6, 40, 796000)]
    assert len(star.time_whole_seconds(ev).collect()) == 1


def test_weekday_numbering_and_iso_weeks(spark):
    sunday = 1541289600000  # 2018-11-04 00:00 UTC
    dec31 = 1546214400000   # 2018-12-31
    jan1 = 1609459200000    # 2021-01-01
    ev = events_df(spark, [dict(ts=sunday), dict(ts=dec31), dict(ts=jan1)])
    mon = {r.start_time.date(): r for r in star.time_with_day_monday(ev).collect()}
    sun = {r.start_time.date(): r for r in star.time_sunday_weekday(ev).collect()}
    assert mon[dt.date(2018, 11, 4)].weekday == 6 and sun[dt.date(2018, 11, 4)].weekday == 0
    assert (mon[dt.date(2018, 12, 31)].week, mon[dt.date(2018, 12, 31)].year) == (1, 2018)
    assert (mon[dt.date(2021, 1, 1)].week, mon[dt.date(2021, 1, 1)].year) == (53, 2021)


# ---------------------------------------------------------------------------
# serving

def csv_df(spark, rows_):
    base = {c: "" for c in schemas.EVENT_CSV_COLUMNS}
    out = []
    for r in rows_:
        d = dict(base, artist="A", song="S", firstName="Ann", lastName="Lee", length="1.5",
                 sessionId="1", itemInSession="0", userId="1", source_file="event_data/x.csv")
        d.update(r)
        out.append(Row(**d))
    return spark.createDataFrame(out, schemas.ACTIVITY_CSV)


def test_song_listeners_collapse_replays_but_keep_namesakes(spark):
    df = csv_df(spark, [dict(userId="1", itemInSession="0"), dict(userId="1", itemInSession="1"),
                        dict(userId="2", itemInSession="2")])
    table = serving.song_listeners_table(df)
    assert rows(serving.song_listeners(table, "S"), "firstName", "lastName") == \
        [("Ann", "Lee"), ("Ann", "Lee")]


def test_playlist_is_in_numeric_item_order(spark):
    df = csv_df(spark, [dict(itemInSession=i) for i in ("10", "2", "1")])
    table = serving.user_session_items_table(df)
    out = serving.user_session_playlist(table, 1, 1).collect()
    assert [r.itemInSession for r in out] == [1, 2, 10]


def test_later_file_replaces_a_session_item(spark):
    df = csv_df(spark, [dict(song="old", source_file="event_data/1.csv"),
                        dict(song="new", source_file="event_data/2.csv")])
    table = serving.session_items_table(df)
    again = serving.session_items_table(df, stored=table)
    assert rows(table, "song") == rows(again, "song") == [("new",)]


def test_extract_keeps_rows_that_name_an_artist(spark):
    df = csv_df(spark, [dict(artist=""), dict(artist="A")])
    assert serving.play_extract_count(df).first().row_count == 1


# ---------------------------------------------------------------------------
# reports

def test_late_rows_count_on_their_own_day(spark):
    ev = events_df(spark, [
        dict(ts=DAY + 1000, source_file="log_data/2018/11/2018-11-01-events.json"),
        dict(ts=DAY + 1000, source_file="log_data/2018/11/2018-11-02-events.json", userId="2"),
    ])
    late = {r.file: r.late_rows for r in reports.late_rows_report(ev).collect()}
    assert late["log_data/2018/11/2018-11-02-events.json"] == 1
    daily = reports.daily_active_users(ev).collect()
    assert [(r.day, r.plays, r.active_users) for r in daily] == [(dt.date(2018, 11, 1), 2, 2)]


def test_level_changes_across_many_chunks_match_a_row_by_row_model(spark):
    import random
    rnd = random.Random(3)
    data = []
    for user in ("1", "2", "3"):
        for i in range(60):
            data.append(dict(userId=user, ts=DAY + rnd.randrange(0, 10_000_000), itemInSession=i,
                             level=rnd.choice(["free", "paid", "paid", None])))
    ev = events_df(spark, data)
    got = {r.user_id: (r.upgrades, r.downgrades, r.last_level)
           for r in reports.level_changes(ev, bucket_ms=400_000).collect()}
    want = {}
    for user in ("1", "2", "3"):
        seq = sorted((d["ts"], 1, d["itemInSession"], d["level"] or "") for d in data
                     if d["userId"] == user)
        levels = [s[3] or None for s in seq]
        up = sum(1 for a, b in zip(levels, levels[1:]) if (a, b) == ("free", "paid"))
        down = sum(1 for a, b in zip(levels, levels[1:]) if (a, b) == ("paid", "free"))
        if up + down:
            want[int(user)] = (up, down, levels[-1])
    assert got == want
