"""Small made-up logs for the reports on listeners, with the rows that chunked steps could get wrong."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cadence.plans import audience, catalogue, reports
from tests.test_edge_cases import DAY, events_df, known_df, rows, songs_df

HOUR = 3_600_000
WEEK = 7 * 24 * HOUR


def at(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_history_joins_periods_across_days_and_the_stored_row(spark):
    days = [DAY, DAY + 1, DAY + 24 * HOUR, DAY + 48 * HOUR, DAY + 49 * HOUR]
    log = events_df(spark, [dict(ts=t, level=level) for t, level in zip(days, ["free", "free", "free", "paid", None])] * 2)
    known = known_df(spark, [(1, "Ann", "Lee", "F", "free"), (2, None, None, None, None)])
    found = audience.users_history(log, known)
    columns = ("user_id", "version", "level", "valid_from", "valid_to", "is_current")
    assert sorted(tuple(r[c] for c in columns) for r in found.collect()) == [
        (1, 1, "free", None, at(days[3]), False), (1, 2, "paid", at(days[3]), at(days[4]), False),
        (1, 3, None, at(days[4]), None, True), (2, 1, None, None, None, True)]


def test_retention_has_weeks_in_which_nobody_came_back(spark):
    log = events_df(spark, [dict(ts=DAY), dict(ts=DAY), dict(userId="2", ts=DAY + 2 * WEEK), dict(userId="", ts=DAY + 5 * WEEK)])
    monday = dt.date(2018, 10, 29)
    assert rows(audience.listener_retention(log), "cohort_week", "weeks_since", "cohort_users", "active_users", "retention") == [
        (monday, 0, 1, 1, 1.0), (monday, 1, 1, 0, 0.0), (monday, 2, 1, 0, 0.0), (monday + dt.timedelta(14), 0, 1, 1, 1.0)]


def test_peaks_carry_over_midnight_and_end_before_the_next_start(spark):
    log = events_df(spark, [
        dict(ts=DAY, length=60.9), dict(ts=DAY + 60_000, length=60.0),  # one after the other
        dict(ts=DAY + 24 * HOUR - 1000, length=2 * 86_400.0), dict(ts=DAY + 24 * HOUR - 500, length=1.0, userId="2"),
        dict(ts=DAY, length=None), dict(ts=DAY, length=0.5), dict(ts=DAY, length=float("nan")), dict(ts=DAY, length=float("inf"))])
    assert rows(audience.peak_streams(log), "day", "peak_streams", "peak_at") == [
        (dt.date(2018, 11, 1), 2, at(DAY + 24 * HOUR - 500)), (dt.date(2018, 11, 2), 2, at(DAY + 24 * HOUR)),
        (dt.date(2018, 11, 3), 1, at(DAY + 48 * HOUR))]


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_feedback_belongs_to_the_last_play_before_it(spark, stretch):
    log = events_df(spark, [
        dict(itemInSession=0, page="Thumbs Up"),  # no play before it
        dict(itemInSession=1, song="a", artist="x"), dict(itemInSession=1, song="b", artist="x"),
        dict(itemInSession=1, page="Thumbs Down"),
        dict(itemInSession=9, page="Thumbs Up"), dict(itemInSession=9, page="Thumbs Up"), dict(itemInSession=9, song="c"),
        dict(itemInSession=12, page="Add to Playlist"), dict(itemInSession=13, page="Thumbs Up", userId="2"),
        dict(itemInSession=None, page="Thumbs Up"), dict(itemInSession=None, song="d", artist="y")])
    counts = {r.song: tuple(r)[2:] for r in audience.song_feedback(log, stretch).collect()}
    assert counts == {"a": (1, 0, 0, 0), "b": (1, 1, 0, 0), "c": (1, 0, 0, 1), "d": (1, 0, 0, 0)}


def test_churn_leaves_out_earlier_cancellations(spark):
    first = dt.date(2018, 11, 1)
    log = events_df(spark, [
        dict(ts=DAY - 1, sessionId=1, level="paid"), dict(ts=DAY - 24 * HOUR - 1, sessionId=1), dict(ts=DAY - 15 * 24 * HOUR),
        dict(ts=DAY + HOUR, page=audience.CANCELLED_PAGE), dict(ts=DAY - HOUR, userId="2", page="Thumbs Up"),
        dict(ts=DAY - 40 * 24 * HOUR, userId="3", page=audience.CANCELLED_PAGE), dict(ts=DAY - 1, userId="3")])
    found = audience.churn_features(log, [first, first + dt.timedelta(14)])
    assert [tuple(r) for r in found.orderBy("snapshot", "user_id").collect()] == [
        (first, 1, 2, 0, 0, 0, 1, 2, 0.5, True), (first, 2, 0, 1, 0, 0, 1, 1, 0.0, False)]


def test_texts_are_folded_only_where_nothing_equals_them(spark):
    songs = songs_df(spark, [dict(song_id="SO2", title="Été", artist_name="A"), dict(song_id="SO1", title=" été", artist_name="a "),
                             dict(song_id="SO3", title="T", artist_name="A")])
    log = events_df(spark, [dict(song="ÉTÉ", artist="a"), dict(song="T", artist="A"), dict(song="t", artist="A"),
                            dict(song="T  T", artist="A"), dict(song=None, artist="A")])
    found = catalogue.unmatched_songs(log, songs)
    assert {r.song: (r.plays, r.song_id) for r in found.collect()} == {
        "ÉTÉ": (1, "SO1"), "t": (1, "SO3"), "T  T": (1, None)}


def test_a_listener_counts_once_however_much_they_play(spark):
    songs = songs_df(spark, [dict(), dict(song_id="SO2", artist_id="AR2", artist_name="B", title="U")])
    heavy = [dict(level="paid", song="T", artist="A", length=100.0, ts=DAY + i) for i in range(9)]
    log = events_df(spark, heavy + [dict(level="paid", song="?", ts=DAY), dict(song="U", artist="B", length=100.0),
                                    dict(level="paid", userId="2", song="U", artist="B", length=100.0),
                                    dict(level="paid", userId="2", song="U", artist="B", length=100.0, source_file="b")])
    shares = {r.artist_id: (r.listeners, r.plays, round(r.share, 9)) for r in catalogue.artist_payout_shares(log, songs).collect()}
    assert shares == {"AR1": (1, 9, 0.9), None: (1, 1, 0.1), "AR2": (1, 1, 1.0)}


def test_reports_of_an_empty_log_are_empty(spark):
    log, songs = events_df(spark, []), songs_df(spark, [])
    for found in [audience.users_history(log, known_df(spark, [])), audience.listener_retention(log), audience.peak_streams(log),
                  audience.song_feedback(log), audience.churn_features(log, [dt.date(2018, 11, 1)]),
                  catalogue.unmatched_songs(log, songs), catalogue.artist_payout_shares(log, songs)]:
        assert found.collect() == []


def shuffle_keys(df) -> str:
    return " ".join(re.findall(r"hashpartitioning\([^)]*\)", df._jdf.queryExecution().executedPlan().toString()))


def test_whole_rows_are_compared_without_moving_them(spark):
    log = events_df(spark, [dict(ts=DAY), dict(ts=DAY), dict(ts=DAY, song=None, artist="x"), dict(ts=DAY, song="x", artist=None)])
    (report,) = reports.repeated_lines_report(log).collect()
    assert (report["rows"], report["distinct_rows"], report["repeated"]) == (4, 3, 1)
    snapshot = dt.date(1970, 1, 1) + dt.timedelta(DAY // (24 * HOUR) + 1)
    features = audience.churn_features(log, [snapshot])
    assert [r["plays"] for r in features.collect()] == [3]
    for df in (reports.repeated_lines_report(log), features):
        assert shuffle_keys(df) and "userAgent" not in shuffle_keys(df)
