"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``song_records``, ``activity_log``, ``activity_csv``, ``known_users`` as
Parquet) and returns a lazy DataFrame.  They are thin: the work lives in
:mod:`cadence.plans.star`, :mod:`cadence.plans.reports` and
:mod:`cadence.plans.serving`, which take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import  union_batches
from cadence.plans import audience, catalogue, jobs, reports, serving, star
from cadence.plans.inputs import Inputs


def _in(spark: SparkSession, root: str) -> Inputs:
    return Inputs(spark, root)


# ---------------------------------------------------------------------------
# Dimensions

def songs_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension: every catalogue record in five columns, repeats kept."""
    return star.songs_all_rows(_in(spark, root).song_records)


def songs_first_per_id(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension: one row per song id from its first record."""
    return star.songs_first_per_id(_in(spark, root).song_records)


def artists_first_per_id(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension: one row per artist id from its first record."""
    return star.artists_first_per_id(_in(spark, root).song_records)


def artists_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension: distinct artist attribute rows."""
    return star.artists_distinct_rows(_in(spark, root).song_records)


def song_artist_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Both ids for a (title, artist name, duration) probe."""
    return star.song_artist_lookup(_in(spark, root).song_records)


def users_latest_play(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension from each user's latest play."""
    return star.users_latest_play(_in(spark, root).activity_log)


def users_upsert_level(spark: SparkSession, root: str) -> DataFrame:
    """Stored users merged with play users; stored users only get their level updated."""
    i = _in(spark, root)
    return star.users_upsert_level(i.activity_log, i.known_users)


def users_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension: distinct user attribute rows among plays."""
    return star.users_distinct_rows(_in(spark, root).activity_log)


def users_new_only(spark: SparkSession, root: str) -> DataFrame:
    """Distinct play-user rows of users not stored yet."""
    i = _in(spark, root)
    return star.users_new_only(i.activity_log, i.known_users)


def time_monday_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension to the millisecond, Monday = 0, no day of month."""
    return star.time_monday_weekday(_in(spark, root).activity_log)


def time_with_day_monday(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension to the millisecond, seven columns, Monday = 0."""
    return star.time_with_day_monday(_in(spark, root).activity_log)


def time_sunday_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension to the millisecond, seven columns, Sunday = 0."""
    return star.time_sunday_weekday(_in(spark, root).activity_log)


def time_whole_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension cut to whole seconds, Sunday = 0."""
    return star.time_whole_seconds(_in(spark, root).activity_log)


# ---------------------------------------------------------------------------
# Facts

def songplays_title_join(spark: SparkSession, root: str) -> DataFrame:
    """Lake fact: plays joined to every record with the same title."""
    i = _in(spark, root)
    return star.songplays_title_join(i.activity_log, i.song_records)


def songplays_first_match(spark: SparkSession, root: str) -> DataFrame:
    """Relational fact: one row per play, first matching song, ids from 1."""
    i = _in(spark, root)
    return star.songplays_first_match(i.activity_log, i.song_records)


def songplays_title_artist(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse fact: plays matched on title and artist, ids from 0."""
    i = _in(spark, root)
    return star.songplays_title_artist(i.activity_log, i.song_records)


def songplays_three_key_left(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact: every play left-matched on three keys, whole seconds, ids from 0."""
    i = _in(spark, root)
    return star.songplays_three_key_left(i.activity_log, i.song_records)


def songplays_three_key_literal(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact in the literal layout: title and artist text in the id columns."""
    i = _in(spark, root)
    return star.songplays_three_key_literal(i.activity_log, i.song_records)


# ---------------------------------------------------------------------------
# Reports

def top_songs_by_plays(spark: SparkSession, root: str) -> DataFrame:
    """The ten catalogue songs played most often."""
    i = _in(spark, root)
    return reports.top_songs_by_plays(i.activity_log, i.song_records)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per UTC day."""
    return reports.daily_active_users(_in(spark, root).activity_log)


def plays_by_hour_and_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per UTC hour and level."""
    return reports.plays_by_hour_and_level(_in(spark, root).activity_log)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per (session, user)."""
    return reports.session_summary(_in(spark, root).activity_log)


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: rows of earlier and later days than the file's date."""
    return reports.late_rows_report(_in(spark, root).activity_log)


def repeated_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: exact repeated lines."""
    return reports.repeated_lines_report(_in(spark, root).activity_log)


def song_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """Output rows and matched plays of the four song-matching rules."""
    i = _in(spark, root)
    return reports.song_match_rates(i.activity_log, i.song_records)


def level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per user: upgrades and downgrades between consecutive plays."""
    return reports.level_changes(_in(spark, root).activity_log)


def session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per user: sessions and the median and longest idle time between them."""
    return reports.session_gaps(_in(spark, root).activity_log)


def artist_reach_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per artist and subscription level."""
    return reports.artist_reach_by_level(_in(spark, root).activity_log)


def listening_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per user: longest run of consecutive days with a play."""
    return reports.listening_streaks(_in(spark, root).activity_log)


def approx_listeners_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per artist."""
    return reports.approx_listeners_per_artist(_in(spark, root).activity_log)


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of events per session."""
    return reports.approx_session_length_quantiles(_in(spark, root).activity_log)


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of the one-row-per-play fact table."""
    i = _in(spark, root)
    return reports.table_preview(i.activity_log, i.song_records)


def event_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: lines and plays loaded."""
    return reports.event_file_audit(_in(spark, root).activity_log)


def song_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per song file: records and distinct songs loaded."""
    return reports.song_file_audit(_in(spark, root).song_records)


def catalogue_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month of play, how much of the catalogue was played at least once."""
    i = _in(spark, root)
    plays = star.first_match_rows(i.activity_log, i.song_records)
    total = star.songs_first_per_id(i.song_records).agg(F.count(F.lit(1)).alias("catalogue_songs"))
    months = plays.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month")).agg(
        F.count_distinct("song_id").alias("songs_played"))
    return months.join(total).select("year", "month", "songs_played", "catalogue_songs",
                                     F.try_divide("songs_played", "catalogue_songs").alias("share"))


# ---------------------------------------------------------------------------
# Listeners and artists

CHURN_SNAPSHOTS = (dt.date(2026, 12, 27), dt.date(2027, 1, 10))


def users_history_build(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension with history: one row per period with the same name, gender and level."""
    i = _in(spark, root)
    return audience.users_history(i.activity_log, i.known_users)


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per week of first play, listeners who came back in each later week."""
    return audience.listener_retention(_in(spark, root).activity_log)


def peak_streams(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the most songs playing at one moment, and when."""
    return audience.peak_streams(_in(spark, root).activity_log)


def song_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Per song played: plays, thumbs up, thumbs down and playlist additions."""
    return audience.song_feedback(_in(spark, root).activity_log)


def churn_features(spark: SparkSession, root: str) -> DataFrame:
    """Per user and snapshot: two weeks of behaviour, and whether they cancelled in the next two."""
    return audience.churn_features(_in(spark, root).activity_log, CHURN_SNAPSHOTS)


def unmatched_songs_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Songs played but not in the catalogue, resolved where only case, form or outer spaces differ."""
    i = _in(spark, root)
    return catalogue.unmatched_songs(i.activity_log, i.song_records)


def artist_payout_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per month, paying listeners' subscriptions split over the artists they played."""
    i = _in(spark, root)
    return catalogue.artist_payout_shares(i.activity_log, i.song_records)


# ---------------------------------------------------------------------------
# Quality


# ---------------------------------------------------------------------------
# Serving

def play_extract_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows of the play extract of the CSV exports."""
    return serving.play_extract_count(_in(spark, root).activity_csv)


def session_items_table(spark: SparkSession, root: str) -> DataFrame:
    """Lookup table keyed by (session, item)."""
    return serving.session_items_table(_in(spark, root).activity_csv)


def user_session_items_table(spark: SparkSession, root: str) -> DataFrame:
    """Lookup table keyed by (user, session), clustered by item."""
    return serving.user_session_items_table(_in(spark, root).activity_csv)


def song_listeners_table(spark: SparkSession, root: str) -> DataFrame:
    """Lookup table keyed by (song, user)."""
    return serving.song_listeners_table(_in(spark, root).activity_csv)
