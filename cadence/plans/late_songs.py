"""Facts whose songs reach the catalogue after they were played.

A stored fact holds ids, not the texts that it was matched by.  The texts of unmatched plays are
therefore kept in a table of their own, next to the facts.  A later catalogue is matched with
those only, and just the months that hold a fact to fill in are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from cadence import schemas
from cadence.operators import dense_sequence
from cadence.plans import star
from cadence.plans.jobs import stage
from cadence.sources import Store
from cadence.sources.store import TableSpec

MONTH = StructField("play_month", DateType(), True)
TABLES = {
    "songplays": TableSpec(StructType([*schemas.SONGPLAYS.fields, MONTH]), ("play_month",)),
    "unmatched_plays": TableSpec(StructType([
        StructField("songplay_id", LongType(), True), StructField("song", StringType(), True),
        StructField("artist", StringType(), True), StructField("length", DoubleType(), True), MONTH]), ("play_month",)),
}


def load_plays(store: Store, events: DataFrame, song_records: DataFrame) -> None:
    """Append one fact per play, by month, and the texts of plays that match no song yet.

    The texts are stored first: if the load stops between the two writes, they belong to no fact
    and change nothing, and the same load can run again.
    """
    store.prepare()
    last = store.max_value("songplays", "songplay_id") or 0
    rows = star.first_match_rows(events, song_records, carry=("song", "artist", "length"))
    numbered = dense_sequence(rows, "songplay_id", star.FIRST_MATCH_ORDER, last + 1)
    facts = numbered.withColumn("play_month", F.trunc("start_time", "month"))
    texts = facts.where("song_id is null and song is not null and artist is not null and length is not null")
    months = [r[0] for r in facts.select("play_month").distinct().collect()]
    earlier = store.read("unmatched_plays").where(F.col("play_month").isin(months) & (F.col("songplay_id") <= last))
    columns = store.columns("unmatched_plays")
    store.replace_partitions(earlier.unionByName(texts.select(*columns)), "unmatched_plays", months, "play_month")
    store.append(facts, "songplays")


def fill_late_songs(store: Store, song_records: DataFrame) -> None:
    """Give stored facts without a song the ids that ``song_records``, the whole catalogue, has for them now.

    Facts with a song keep it, and all other values stay.  A month's facts are replaced when the
    write commits, so a failed run leaves them as they were; a second run finds nothing to fill in.
    """
    lookup = star.first_song_lookup(song_records).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"),
        F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_artist_id"))
    open_ids = store.read("songplays").where("song_id is null").select("play_month", "songplay_id")
    found = (store.read("unmatched_plays").join(lookup, ["song", "artist", "length"])
             .join(open_ids, ["play_month", "songplay_id"], "left_semi"))
    found = stage(found.select("play_month", "songplay_id", "_song_id", "_artist_id"), "late-songs")
    months = [r[0] for r in found.select("play_month").distinct().collect()]
    if not months:
        return
    facts = store.read("songplays").where(F.col("play_month").isin(months)).join(found, ["play_month", "songplay_id"], "left")
    late = F.col("_song_id").isNotNull()
    filled = facts.withColumns({"song_id": F.when(late, F.col("_song_id")).otherwise(F.col("song_id")),
                                "artist_id": F.when(late, F.col("_artist_id")).otherwise(F.col("artist_id"))})
    store.write_partitions(filled, "songplays")
