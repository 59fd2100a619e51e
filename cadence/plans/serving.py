"""Serving tables: the play extract of the CSV exports and three keyed lookup tables.

Each lookup table answers one query shape by key, the way a wide-column store
is modelled one table per query:

* ``session_items``       key (sessionid, itemInSession)          -> what was played
* ``user_session_items``  key ((userid, sessionid), itemInSession) -> a user's session playlist
* ``song_listeners``      key ((song), userid)                     -> who listened to a title

Rows with an existing key replace the stored row (last arrival wins).  Arrival
order is the file order, then a content order inside a file, so the result is
deterministic and loading the same rows again changes nothing.  Every table is
one ``groupBy`` with a map-side ``max`` of (order, values), so hot keys are
collapsed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions import text_to_int
from cadence.operators import filter_non_empty, lookup_by_key, upsert_last_wins


def play_extract(csv_events: DataFrame) -> DataFrame:
    """CSV rows that name an artist, in the eleven extract columns, text unchanged."""
    return filter_non_empty(csv_events, "artist").select(*schemas.PLAY_EXTRACT_COLUMNS)


def play_extract_count(csv_events: DataFrame) -> DataFrame:
    """Number of extract rows (data rows only; repeats count each time)."""
    return play_extract(csv_events).agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def _with_file(csv_events: DataFrame) -> DataFrame:
    return filter_non_empty(csv_events, "artist")


def session_items_table(csv_events: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """What was played at each (session, item): artist, title and 32-bit length."""
    rows = _with_file(csv_events).select(
        text_to_int("sessionId").alias("sessionid"),
        text_to_int("itemInSession").alias("itemInSession"),
        "artist", "song",
        F.col("length").try_cast("float").alias("song_length"),
        "source_file", "userId", F.col("length").alias("_length_text"))
    order = ["source_file", "userId", "artist", "song", "_length_text"]
    incoming = rows.select("sessionid", "itemInSession", "artist", "song", "song_length",
                           "source_file", "userId", "_length_text")
    picked = upsert_last_wins(None, incoming, ["sessionid", "itemInSession"], order)
    merged = picked.select(*schemas.SESSION_ITEMS.names)
    if stored is not None:
        merged = upsert_last_wins(stored, merged, ["sessionid", "itemInSession"], [])
    return merged.select(*schemas.SESSION_ITEMS.names)


def user_session_items_table(csv_events: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """A user's session playlist keyed by (user, session), clustered by item."""
    rows = _with_file(csv_events).select(
        text_to_int("userId").alias("userid"), text_to_int("sessionId").alias("sessionid"),
        text_to_int("itemInSession").alias("itemInSession"),
        "artist", "song", "firstName", "lastName", "source_file")
    keys = ["userid", "sessionid", "itemInSession"]
    picked = upsert_last_wins(None, rows, keys,
                              ["source_file", "artist", "song", "firstName", "lastName"])
    merged = picked.select(*schemas.USER_SESSION_ITEMS.names)
    if stored is not None:
        merged = upsert_last_wins(stored, merged, keys, [])
    return merged.select(*schemas.USER_SESSION_ITEMS.names)


def song_listeners_table(csv_events: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Listeners of each title keyed by (song, user): replays collapse, namesakes do not."""
    rows = _with_file(csv_events).select(
        "song", text_to_int("userId").alias("userid"), "firstName", "lastName", "source_file")
    keys = ["song", "userid"]
    picked = upsert_last_wins(None, rows, keys, ["source_file", "firstName", "lastName"])
    merged = picked.select(*schemas.SONG_LISTENERS.names)
    if stored is not None:
        merged = upsert_last_wins(stored, merged, keys, [])
    return merged.select(*schemas.SONG_LISTENERS.names)


def session_item(table: DataFrame, session_id: int, item: int) -> DataFrame:
    """Artist, title and length played at one (session, item): at most one row."""
    return (lookup_by_key(table, sessionid=session_id, itemInSession=item)
            .select("artist", "song", "song_length"))


def user_session_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Songs one user played in one session, in numeric item order, with the user's name."""
    return (lookup_by_key(table, userid=user_id, sessionid=session_id)
            .select("itemInSession", "artist", "song", "firstName", "lastName")
            .orderBy("itemInSession"))


def song_listeners(table: DataFrame, song: str) -> DataFrame:
    """Names of every user who played ``song`` (exact text), once per user id."""
    return lookup_by_key(table, song=song).select("firstName", "lastName")


def stored_lookups(spark: SparkSession, database: str, session_id: int, item: int, user_id: int,
                   user_session: int, song: str) -> DataFrame:
    """Answer the three lookups from a database that the serving load has filled, in one table."""
    names = F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name")
    none = {c: F.lit(None).cast(t).alias(c) for c, t in (
        ("item", "int"), ("artist", "string"), ("song", "string"), ("song_length", "float"),
        ("first_name", "string"), ("last_name", "string"))}
    item_row = session_item(spark.table(f"`{database}`.`session_items`"), session_id, item).select(
        F.lit("session_item").alias("lookup"), none["item"], "artist", "song", "song_length", none["first_name"], none["last_name"])
    playlist = user_session_playlist(spark.table(f"`{database}`.`user_session_items`"), user_id, user_session).select(
        F.lit("user_session").alias("lookup"), F.col("itemInSession").alias("item"), "artist", "song", none["song_length"], *names)
    listeners = song_listeners(spark.table(f"`{database}`.`song_listeners`"), song).select(
        F.lit("song_listeners").alias("lookup"), none["item"], none["artist"], none["song"], none["song_length"], *names)
    return item_row.unionByName(playlist).unionByName(listeners)
