"""Plays seen from the catalogue: texts that match no song, and what each artist is owed.

Plays are counted per distinct text before they meet the catalogue, so a hit song is one row in
the join however often it was played.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadence.functions import utc_date
from cadence.plans import star
from cadence.plans.audience import distinct_events


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """Lower case, composed Unicode form, no spaces at the ends; Spark has no function for the form."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t.lower()).strip(" "), na_action="ignore")


def unmatched_songs(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Song and artist texts played but not in the catalogue, with the song they name once folded.

    Repeated lines count as plays.  Where several songs fit, the smallest ids are taken; where none
    does, both ids are null.
    """
    played = (star.plays(events).dropna(subset=["song", "artist"])
              .groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays")))
    ids = song_records.groupBy("title", "artist_name").agg(F.min(F.struct("song_id", "artist_id")).alias("ids"))
    exact = (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))
    missing = played.join(ids, exact, "left_anti").withColumns({"_song": folded("song"), "_artist": folded("artist")})
    by_fold = (ids.dropna(subset=["title", "artist_name"])
               .select(folded("title").alias("_song"), folded("artist_name").alias("_artist"), "ids")
               .groupBy("_song", "_artist").agg(F.min("ids").alias("ids")))
    return missing.join(by_fold, ["_song", "_artist"], "left").select(
        "song", "artist", "plays", "ids.song_id", "ids.artist_id")


def artist_payout_shares(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Per month and artist: paying listeners, plays, and the artist's share of their subscriptions.

    Each paying listener counts as 1 in a month, split evenly over their plays.  Plays that match
    no song share the row whose ``artist_id`` is null, so a month's shares add up to its listeners.
    """
    paid = distinct_events(star.user_plays(events).where(F.col("level") == F.lit("paid")),
                           ["ts", "userId", "song", "artist", "length"])
    day = utc_date("ts")
    texts = paid.groupBy(F.year(day).alias("year"), F.month(day).alias("month"), "userId", "song", "artist", "length").agg(
        F.count(F.lit(1)).alias("plays"))
    lookup = star.first_song_lookup(song_records)
    same = ((F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))
            & (F.col("length") == F.col("duration")))
    per_artist = (texts.join(lookup, same, "left").groupBy("year", "month", "userId", "artist_id")
                  .agg(F.sum("plays").alias("plays")))
    all_plays = F.sum("plays").over(Window.partitionBy("year", "month", "userId"))
    return (per_artist.withColumn("part", F.col("plays") / all_plays).groupBy("year", "month", "artist_id")
            .agg(F.count(F.lit(1)).alias("listeners"), F.sum("plays").alias("plays"), F.sum("part").alias("share")))
