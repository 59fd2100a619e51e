"""Star-schema tables: the songplays fact and the users, songs, artists and time dimensions.

Four load profiles build the same five tables with different rules; each rule
is a parameter or a separate function here:

==============  ==========  ===================  ============  ==================
aspect          lake        relational           warehouse     daily
==============  ==========  ===================  ============  ==================
song match      title       title+artist+length  title+artist  title+artist+length
unmatched play  dropped     kept, null ids       dropped       kept, null ids
several hits    multiply    first only           multiply      multiply
start_time      ms          ms                   ms            whole seconds
weekday 0       Monday      Monday               Sunday        Sunday
users           latest row  first row, last lvl  distinct      distinct, new only
artists         one per id  first per id         distinct      distinct
songs           all rows    first per id         all rows      all rows
play id         sparse      dense from 1         dense from 0  dense from 0
==============  ==========  ===================  ============  ==================

Every function takes DataFrames and returns a DataFrame; nothing is collected.
Text is matched exactly (no trimming, case folding or Unicode normalisation),
and durations are matched as exact doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import (calendar_parts, epoch_ms_to_second, epoch_ms_to_timestamp,
                               floor_div, text_to_int)
from cadence.operators import (add_partition_columns, bounded_broadcast, dense_sequence,
                               distinct_rows, first_match_lookup, first_per_key, latest_per_key,
                               surrogate_unique, upsert_columns)

PLAY_PAGE = "NextSong"

# Arrival order of events: time, then session, then position in the session.
EVENT_ORDER = ["ts", "sessionId", "itemInSession"]

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]


# ---------------------------------------------------------------------------
# Plays

def plays(events: DataFrame) -> DataFrame:
    """Song plays: events whose page is exactly ``NextSong`` (repeated lines kept)."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def user_plays(events: DataFrame) -> DataFrame:
    """Plays by logged-in users (``userId`` not empty)."""
    return plays(events).where(F.col("userId") != F.lit(""))


def user_id(c: str | Column = "userId") -> Column:
    """The textual user id as an integer; empty text gives null."""
    return text_to_int(c)


# ---------------------------------------------------------------------------
# Songs and artists

def songs_all_rows(song_records: DataFrame) -> DataFrame:
    """Every catalogue record projected to the five song columns, repeats kept."""
    return song_records.select(*SONG_COLUMNS)


def songs_first_per_id(song_records: DataFrame) -> DataFrame:
    """One row per song id from its first record (smallest file, then smallest values)."""
    picked = first_per_key(song_records, ["song_id"],
                           ["source_file", "title", "artist_id", "year", "duration"],
                           ["title", "artist_id", "year", "duration"])
    return picked.select(*SONG_COLUMNS)


def _artist_rows(song_records: DataFrame, with_file: bool = True) -> DataFrame:
    return song_records.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
        *(["source_file"] if with_file else []))


def artists_first_per_id(song_records: DataFrame) -> DataFrame:
    """One row per artist id from the first record naming it (nulls sort first)."""
    rows = _artist_rows(song_records)
    picked = first_per_key(rows, ["artist_id"],
                           ["source_file", "name", "location", "latitude", "longitude"],
                           ["name", "location", "latitude", "longitude"])
    return picked.select(*ARTIST_COLUMNS)


def artists_distinct_rows(song_records: DataFrame) -> DataFrame:
    """Distinct artist attribute rows; an artist with two locations appears twice."""
    return distinct_rows(_artist_rows(song_records, with_file=False), ARTIST_COLUMNS)


def song_artist_lookup(song_records: DataFrame, details: tuple[str, ...] = ()) -> DataFrame:
    """Songs (first per id) joined to artists (first per id): both ids for a probe triple.

    ``details`` may add ``song_year`` and ``artist_location``.
    """
    songs = songs_first_per_id(song_records).withColumnRenamed("year", "song_year")
    artists = artists_first_per_id(song_records).select("artist_id", F.col("name").alias("artist_name"),
                                                        F.col("location").alias("artist_location"))
    return songs.join(artists, "artist_id", "inner").select(
        "song_id", "title", "artist_name", "duration", "artist_id", *details)


# ---------------------------------------------------------------------------
# Users

def _user_rows(events: DataFrame) -> DataFrame:
    return user_plays(events).select(
        user_id().alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", *EVENT_ORDER)


_USER_TIES = ["level", "first_name", "last_name", "gender"]


def users_latest_play(events: DataFrame) -> DataFrame:
    """Each user's attributes from their latest play (ties: greatest attributes)."""
    latest = latest_per_key(_user_rows(events), ["user_id"], EVENT_ORDER + _USER_TIES,
                            ["first_name", "last_name", "gender", "level"])
    return latest.select(*USER_COLUMNS)


def users_distinct_rows(events: DataFrame) -> DataFrame:
    """Distinct user attribute rows among plays; a user seen as free and paid appears twice."""
    return distinct_rows(_user_rows(events), USER_COLUMNS)


def stored_users(known_users: DataFrame) -> DataFrame:
    """A stored users table in the star layout (integer user id)."""
    return known_users.select(F.col("user_id").cast("int").alias("user_id"),
                              "first_name", "last_name", "gender", "level")


def users_upsert_level(events: DataFrame, known_users: DataFrame) -> DataFrame:
    """Merge play users into the stored table: new users inserted, stored users get their level.

    New users take names and gender from their first play and level from their
    last; stored users keep names and gender and take the level of their last
    play, even when it is null.
    """
    return upsert_columns(stored_users(known_users), _user_rows(events), ["user_id"], ["level"],
                          EVENT_ORDER + _USER_TIES).select(*USER_COLUMNS)


def users_new_only(events: DataFrame, known_users: DataFrame) -> DataFrame:
    """Distinct play-user rows of users absent from the stored table; stored users untouched."""
    stored = known_users.select(F.col("user_id").cast("long").alias("_uid")).distinct()
    rows = users_distinct_rows(events)
    return rows.join(stored, rows["user_id"].cast("long") == stored["_uid"], "left_anti")


# ---------------------------------------------------------------------------
# Time

def time_dimension(events: DataFrame, *, whole_seconds: bool = False, with_day: bool = True,
                   sunday_first: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct play times with UTC calendar parts.

    ``whole_seconds`` cuts times to the second before deduplication;
    ``with_day`` adds the day of month; ``sunday_first`` numbers weekdays from
    Sunday = 0 instead of Monday = 0.  Times are deduplicated before the parts
    are derived, so each part is computed once per distinct time.  ``by``
    names columns (such as a load date) that times are distinct within.
    """
    ts = plays(events).select(*by, "ts")
    if whole_seconds:
        distinct = ts.select(*by, floor_div("ts", 1000).alias("_s")).distinct()
        ms = F.col("_s") * F.lit(1000)
        start = F.timestamp_seconds(F.col("_s"))
    else:
        distinct = ts.distinct().withColumnRenamed("ts", "_s")
        ms = F.col("_s")
        start = epoch_ms_to_timestamp(F.col("_s"))
    parts = calendar_parts(ms, with_day=with_day, sunday_first=sunday_first)
    return distinct.select(start.alias("start_time"), *[c.alias(n) for n, c in parts.items()], *by)


def time_monday_weekday(events: DataFrame) -> DataFrame:
    return time_dimension(events, with_day=False)


def time_with_day_monday(events: DataFrame) -> DataFrame:
    return time_dimension(events)


def time_sunday_weekday(events: DataFrame) -> DataFrame:
    return time_dimension(events, sunday_first=True)


def time_whole_seconds(events: DataFrame) -> DataFrame:
    return time_dimension(events, whole_seconds=True, sunday_first=True)


# ---------------------------------------------------------------------------
# Facts

def _fact_select(start_time: Column, song_id: Column, artist_id: Column) -> list[Column]:
    return [start_time.alias("start_time"), user_id().alias("user_id"), F.col("level"),
            song_id.alias("song_id"), artist_id.alias("artist_id"),
            F.col("sessionId").cast("int").alias("session_id"), F.col("location"),
            F.col("userAgent").alias("user_agent")]


def _catalogue(song_records: DataFrame) -> DataFrame:
    return song_records.select(F.col("title").alias("_title"),
                               F.col("artist_name").alias("_artist_name"),
                               F.col("duration").alias("_duration"),
                               F.col("song_id").alias("_song_id"),
                               F.col("artist_id").alias("_artist_id"))


def title_join_rows(events: DataFrame, song_records: DataFrame,
                    broadcast_rows: int | None = 2_000_000) -> DataFrame:
    """Plays joined to every record with the same title (lake rule), without ids.

    The catalogue side is broadcast when its row count is within
    ``broadcast_rows`` (``None`` turns the hint off).
    """
    songs = bounded_broadcast(_catalogue(song_records).select("_title", "_song_id", "_artist_id"),
                              broadcast_rows)
    joined = add_partition_columns(plays(events).join(songs, F.col("song") == F.col("_title"),
                                                      "inner"))
    return joined.select(*_fact_select(epoch_ms_to_timestamp("ts"), F.col("_song_id"),
                                       F.col("_artist_id")), "year", "month")


def songplays_title_join(events: DataFrame, song_records: DataFrame,
                         broadcast_rows: int | None = 2_000_000) -> DataFrame:
    """Lake fact: one row per (play, record with that title), sparse unique ids, year/month."""
    rows = title_join_rows(events, song_records, broadcast_rows)
    return surrogate_unique(rows, "songplay_id").select(*FACT_COLUMNS, "year", "month")


def first_song_lookup(song_records: DataFrame, details: tuple[str, ...] = ()) -> DataFrame:
    """Song and artist ids per title, artist name and duration: those of the smallest song id, with its ``details``."""
    return first_match_lookup(song_artist_lookup(song_records, details), ["title", "artist_name", "duration"],
                              ["song_id", "artist_id", *details], ["song_id"])


def first_match_rows(events: DataFrame, song_records: DataFrame, carry: tuple[str, ...] = (),
                     details: tuple[str, ...] = ()) -> DataFrame:
    """Relational fact rows without ids: one per play, ids of the smallest matching song.

    Keeps the ordering columns (``ts``, ``itemInSession``, ``userId``) needed to
    number the rows, and the events' columns in ``carry``.  ``details`` of the matching song
    (see :func:`song_artist_lookup`) come along, as ``carry`` can name its ``_title``,
    ``_artist_name`` and ``_duration``.
    """
    lookup = first_song_lookup(song_records, details)
    lookup = lookup.select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"),
                           F.col("duration").alias("_duration"),
                           F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_artist_id"), *details)
    cond = ((F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist_name"))
            & (F.col("length") == F.col("_duration")))
    joined = plays(events).join(lookup, cond, "left")
    return joined.select(*_fact_select(epoch_ms_to_timestamp("ts"), F.col("_song_id"),
                                       F.col("_artist_id")),
                         F.col("ts").alias("_ts"), F.col("sessionId").alias("_session"),
                         F.col("itemInSession").alias("_item"), F.col("userId").alias("_user"), *carry, *details)


# Event order of plays; the remaining columns only break ties between different rows,
# so identical lines are the only rows whose relative ids are arbitrary.
FIRST_MATCH_ORDER = ["_ts", "_session", "_item", "_user", "level", "song_id", "artist_id",
                     "location", "user_agent"]


def songplays_first_match(events: DataFrame, song_records: DataFrame, start: int = 1) -> DataFrame:
    """Relational fact: exactly one row per play, dense ids from 1 in event order."""
    rows = first_match_rows(events, song_records)
    return dense_sequence(rows, "songplay_id", FIRST_MATCH_ORDER, start).select(*FACT_COLUMNS)


def title_artist_rows(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Warehouse fact rows without ids: plays matched on title and artist name."""
    songs = _catalogue(song_records).select("_title", "_artist_name", "_song_id", "_artist_id")
    cond = (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist_name"))
    joined = plays(events).join(songs, cond, "inner")
    return joined.select(*_fact_select(epoch_ms_to_timestamp("ts"), F.col("_song_id"),
                                       F.col("_artist_id")),
                         F.col("itemInSession").alias("_item"))


TITLE_ARTIST_ORDER = ["start_time", "session_id", "_item", "user_id", "song_id", "level",
                      "artist_id", "location", "user_agent"]


def songplays_title_artist(events: DataFrame, song_records: DataFrame,
                           start: int | Column = 0) -> DataFrame:
    """Warehouse fact: matched plays only (title and artist), dense ids from 0."""
    rows = title_artist_rows(events, song_records)
    return dense_sequence(rows, "songplay_id", TITLE_ARTIST_ORDER, start).select(*FACT_COLUMNS)


def three_key_rows(events: DataFrame, song_records: DataFrame, literal: bool = False,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Daily fact rows without ids: every play, left-matched on title, artist and duration.

    A play with several matching records gives one row per record.  With
    ``literal`` the id columns hold the play's own title and artist text (the
    literal layout some downstream readers of the daily fact expect).
    """
    songs = _catalogue(song_records)
    cond = ((F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist_name"))
            & (F.col("length") == F.col("_duration")))
    joined = plays(events).join(songs, cond, "left")
    song_col, artist_col = ((F.col("song"), F.col("artist")) if literal
                            else (F.col("_song_id"), F.col("_artist_id")))
    return joined.select(*_fact_select(epoch_ms_to_second("ts"), song_col, artist_col),
                         F.col("itemInSession").alias("_item"), *carry)


def three_key_order() -> list[Column]:
    """Id order of the daily fact rows (the last columns only break ties)."""
    return [F.col("start_time"), F.col("session_id"), F.col("_item"), F.col("user_id"),
            F.col("song_id").asc_nulls_first(), F.col("level"), F.col("artist_id"),
            F.col("location"), F.col("user_agent")]


LITERAL_ORDER = ["start_time", "session_id", "_item", "user_id", "level", "song_id", "artist_id",
                 "location", "user_agent"]


def songplays_three_key_left(events: DataFrame, song_records: DataFrame,
                             start: int | Column = 0) -> DataFrame:
    """Daily fact, ids resolved: every play kept, dense ids from 0, whole-second times."""
    rows = three_key_rows(events, song_records)
    return dense_sequence(rows, "songplay_id", three_key_order(), start).select(*FACT_COLUMNS)


def songplays_three_key_literal(events: DataFrame, song_records: DataFrame,
                                start: int | Column = 0) -> DataFrame:
    """Daily fact in the literal layout: title and artist text in the id columns."""
    rows = three_key_rows(events, song_records, literal=True)
    return dense_sequence(rows, "songplay_id", LITERAL_ORDER, start).select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# One wide table

def songplays_flat(events: DataFrame, song_records: DataFrame, known_users: DataFrame) -> DataFrame:
    """Every play with its user, song, artist and calendar attributes; ``level`` is that of the play.

    Each dimension has one row per key, so no play is multiplied; a play without a dimension row
    keeps nulls.  A play finds its song by title, artist name and duration, and takes the other
    attributes in the same join: joined by id, all plays without a song would meet in one task.
    The calendar parts come from the play's own time, which the time dimension
    derives them from too, so that needs no join.
    """
    people = ["first_name", "last_name", "gender"]
    users = first_per_key(users_upsert_level(events, known_users), ["user_id"], people, people)
    parts = calendar_parts("_ts")
    facts = first_match_rows(events, song_records, carry=("_title", "_duration", "_artist_name"),
                             details=("song_year", "artist_location"))
    wide = facts.join(users, "user_id", "left")
    song = {c: F.when(F.col("song_id").isNotNull(), F.col(c)) for c in ("_title", "song_year", "_duration")}
    return wide.select(
        "start_time", "user_id", *people, "level", "song_id", song["_title"].alias("title"), song["song_year"].alias("song_year"),
        song["_duration"].alias("duration"), "artist_id", F.col("_artist_name").alias("artist_name"),
        "artist_location", "session_id", "location", *[parts[c].alias(c) for c in ("year", "month", "day", "hour", "weekday")])
