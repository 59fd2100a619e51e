"""Declared schemas of the service's inputs, staging tables and star tables.

Declaring every schema skips inference passes over the raw files and pins the
types the star tables rely on.  Column names are exactly the service's JSON
keys (matching is case-sensitive).
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One JSON object per song in the catalogue files.
SONG_JSON = _struct(
    ("song_id", StringType()), ("title", StringType()), ("duration", DoubleType()),
    ("year", IntegerType()), ("num_songs", IntegerType()), ("artist_id", StringType()),
    ("artist_name", StringType()), ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()), ("artist_location", StringType()),
)

# Song records as delivered, with the file each record came from.
SONG_RECORDS = StructType(SONG_JSON.fields + [StructField("source_file", StringType(), True)])

# One JSON line per event of the activity log, in the order the service writes fields.
EVENT_JSON = _struct(
    ("artist", StringType()), ("auth", StringType()), ("firstName", StringType()),
    ("gender", StringType()), ("itemInSession", LongType()), ("lastName", StringType()),
    ("length", DoubleType()), ("level", StringType()), ("location", StringType()),
    ("method", StringType()), ("page", StringType()), ("registration", DoubleType()),
    ("sessionId", LongType()), ("song", StringType()), ("status", LongType()),
    ("ts", LongType()), ("userAgent", StringType()), ("userId", StringType()),
)

ACTIVITY_LOG = StructType(EVENT_JSON.fields + [StructField("source_file", StringType(), True)])

# Field order of the daily CSV exports (no userAgent).
EVENT_CSV_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]

# The CSV exports read as text, every field exactly as printed.
EVENT_CSV_TEXT = _struct(*[(name, StringType()) for name in EVENT_CSV_COLUMNS])
ACTIVITY_CSV = StructType(EVENT_CSV_TEXT.fields + [StructField("source_file", StringType(), True)])

# Typed view of the CSV exports.
EVENT_CSV_TYPED = _struct(
    ("artist", StringType()), ("auth", StringType()), ("firstName", StringType()),
    ("gender", StringType()), ("itemInSession", IntegerType()), ("lastName", StringType()),
    ("length", DoubleType()), ("level", StringType()), ("location", StringType()),
    ("method", StringType()), ("page", StringType()), ("registration", DoubleType()),
    ("sessionId", IntegerType()), ("song", StringType()), ("status", IntegerType()),
    ("ts", LongType()), ("userId", IntegerType()),
)

KNOWN_USERS = _struct(
    ("user_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("gender", StringType()), ("level", StringType()),
)

# Staging table for events: lower-case column names, time as a timestamp, user id as a number.
STAGING_EVENTS = _struct(
    ("artist", StringType()), ("auth", StringType()), ("firstname", StringType()),
    ("gender", StringType()), ("iteminsession", IntegerType()), ("lastname", StringType()),
    ("length", DoubleType()), ("level", StringType()), ("location", StringType()),
    ("method", StringType()), ("page", StringType()), ("registration", DoubleType()),
    ("sessionid", IntegerType()), ("song", StringType()), ("status", IntegerType()),
    ("ts", TimestampType()), ("useragent", StringType()), ("userid", DoubleType()),
)

STAGING_SONGS = SONG_JSON

SONGPLAYS = _struct(
    ("songplay_id", LongType()), ("start_time", TimestampType()), ("user_id", IntegerType()),
    ("level", StringType()), ("song_id", StringType()), ("artist_id", StringType()),
    ("session_id", IntegerType()), ("location", StringType()), ("user_agent", StringType()),
)

USERS = _struct(
    ("user_id", IntegerType()), ("first_name", StringType()), ("last_name", StringType()),
    ("gender", StringType()), ("level", StringType()),
)

SONGS = _struct(
    ("song_id", StringType()), ("title", StringType()), ("artist_id", StringType()),
    ("year", IntegerType()), ("duration", DoubleType()),
)

ARTISTS = _struct(
    ("artist_id", StringType()), ("name", StringType()), ("location", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
)

TIME = _struct(
    ("start_time", TimestampType()), ("hour", IntegerType()), ("day", IntegerType()),
    ("week", IntegerType()), ("month", IntegerType()), ("year", IntegerType()),
    ("weekday", IntegerType()),
)

# The five star tables and the key each declares.
STAR_TABLES = {
    "songplays": (SONGPLAYS, "songplay_id"),
    "users": (USERS, "user_id"),
    "songs": (SONGS, "song_id"),
    "artists": (ARTISTS, "artist_id"),
    "time": (TIME, "start_time"),
}

STAGING_TABLES = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
}

# Serving (lookup) tables.
SESSION_ITEMS = _struct(
    ("sessionid", IntegerType()), ("itemInSession", IntegerType()), ("artist", StringType()),
    ("song", StringType()), ("song_length", FloatType()),
)
USER_SESSION_ITEMS = _struct(
    ("userid", IntegerType()), ("sessionid", IntegerType()), ("itemInSession", IntegerType()),
    ("artist", StringType()), ("song", StringType()), ("firstName", StringType()),
    ("lastName", StringType()),
)
SONG_LISTENERS = _struct(
    ("song", StringType()), ("userid", IntegerType()), ("firstName", StringType()),
    ("lastName", StringType()),
)

# Columns of the play extract taken from the CSV exports.
PLAY_EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]
