"""Listening analytics and load audits over the activity log and the catalogue.

All reports are aggregations.  Where a report needs distinct counts or whole-row
deduplication, rows are first reduced by a partial aggregation on the finer key
(for example (day, user) or the whole row), so a heavy account or a run of
repeated lines is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import epoch_ms_to_timestamp, file_date, floor_div, utc_date, utc_hour
from cadence.operators import count_transitions, first_match_lookup, preview
from cadence.operators.dedupe import row_digest
from cadence.plans import star

# ---------------------------------------------------------------------------
# Activity


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day of ``ts``: plays and distinct logged-in listeners.

    The day comes from the event time, not from the file holding the row, so
    late rows count on their own day.
    """
    per_user = (star.plays(events)
                .groupBy(utc_date("ts").alias("day"), F.col("userId"))
                .agg(F.count(F.lit(1)).alias("_plays")))
    return per_user.groupBy("day").agg(
        F.sum("_plays").cast("long").alias("plays"),
        F.count_if(F.col("userId") != F.lit("")).cast("long").alias("active_users"))


def plays_by_hour_and_level(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners by UTC hour and subscription level (null level is a group)."""
    per_user = (star.plays(events)
                .groupBy(utc_hour("ts").alias("hour"), F.col("level"), F.col("userId"))
                .agg(F.count(F.lit(1)).alias("_plays")))
    return per_user.groupBy("hour", "level").agg(
        F.sum("_plays").cast("long").alias("plays"),
        F.count_if(F.col("userId") != F.lit("")).cast("long").alias("listeners"))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (sessionId, userId): first/last time, events, plays, deepest item.

    Repeated lines count once: whole rows are deduplicated first (copies are
    merged map-side), then each session is aggregated with partial aggregates.
    """
    distinct = events.distinct()
    return distinct.groupBy(F.col("sessionId").alias("session_id"),
                            F.col("userId").alias("user_id")).agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("first_ts"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_ts"),
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_if(F.col("page") == F.lit(star.PLAY_PAGE)).cast("long").alias("plays"),
        F.max("itemInSession").cast("long").alias("max_item"))


def level_changes(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per user with at least one change: upgrades, downgrades and the last level.

    Repeated lines count once.  Plays are ordered by (ts, sessionId,
    itemInSession); pairs involving other values or null are not counted.
    Consecutive pairs are found within (user, hour) chunks and across chunk
    edges, so no task holds all plays of one user.
    """
    rows = (star.user_plays(events)
            .select(star.user_id().alias("user_id"), "level", *star.EVENT_ORDER)
            .distinct())
    counted = count_transitions(rows, "user_id", "level", star.EVENT_ORDER,
                                floor_div("ts", bucket_ms),
                                {"upgrades": ("free", "paid"), "downgrades": ("paid", "free")})
    return (counted.where((F.col("upgrades") + F.col("downgrades")) > 0)
            .select("user_id", "upgrades", "downgrades", "last_level"))


def approx_listeners_per_artist(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct logged-in listeners per artist text (HyperLogLog++).

    Each aggregation buffer is a fixed-size sketch, merged map-side, so the
    cost does not grow with the number of listeners of a popular artist.
    """
    return (star.user_plays(events).groupBy("artist")
            .agg(F.approx_count_distinct("userId", rsd).cast("double").alias("listeners")))


def approx_session_length_quantiles(events: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                    accuracy: int = 10_000) -> DataFrame:
    """Estimated quantiles of events per session (Greenwald-Khanna sketches).

    The estimate is always an observed value whose rank is within
    ``1/accuracy`` of the requested quantile.
    """
    sessions = session_summary(events)
    qs = list(quantiles)
    est = sessions.agg(F.percentile_approx("events", qs, accuracy).alias("_est"))
    return est.select(F.posexplode("_est").alias("_i", "_v")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("_v").cast("double").alias("events_estimate"))


def session_gaps(events: DataFrame, bucket_ms: int = 86_400_000,
                 accuracy: int = 10_000) -> DataFrame:
    """Per logged-in user: sessions, and the median and longest idle time between them.

    Events are reduced to one row per (user, session) with its first and last
    time.  A gap is the next session's first event minus this session's last
    event, in seconds (negative when sessions overlap), ordering sessions by
    (first time, session id).  The next session is found within (user, day)
    chunks, and across chunk edges from each chunk's first session, so no task
    holds all sessions of one user.  The median is a quantile sketch whose
    estimate is an observed gap within ``1/accuracy`` of the median's rank.
    """
    sessions = (events.where(F.col("userId") != F.lit(""))
                .groupBy(star.user_id().alias("user_id"), F.col("sessionId"))
                .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
                .withColumn("_chunk", floor_div("_first", bucket_ms)))
    within = Window.partitionBy("user_id", "_chunk").orderBy("_first", "sessionId")
    linked = sessions.withColumn("_next", F.lead("_first").over(within))
    heads = (sessions.groupBy("user_id", "_chunk")
             .agg(F.min(F.struct("_first", "sessionId")).alias("_head")))
    across = Window.partitionBy("user_id").orderBy("_chunk")
    heads = heads.select("user_id", "_chunk",
                         F.lead(F.col("_head._first")).over(across).alias("_next_chunk"))
    gaps = linked.join(heads, ["user_id", "_chunk"]).withColumn(
        "_gap", (F.coalesce(F.col("_next"), F.col("_next_chunk")) - F.col("_last"))
        .cast("double") / F.lit(1000.0))
    return gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.percentile_approx("_gap", 0.5, accuracy).alias("median_gap_seconds"),
        F.max("_gap").alias("max_gap_seconds"))


def artist_reach_by_level(events: DataFrame) -> DataFrame:
    """Per artist text and subscription level: plays and distinct logged-in listeners.

    Plays are first reduced to (artist, level, user) counts, so a heavy
    listener or a hit artist is collapsed map-side before the final grouping.
    """
    per_user = (star.plays(events)
                .groupBy("artist", "level", "userId").agg(F.count(F.lit(1)).alias("_plays")))
    return per_user.groupBy("artist", "level").agg(
        F.sum("_plays").cast("long").alias("plays"),
        F.count_if(F.col("userId") != F.lit("")).cast("long").alias("listeners"))


def listening_streaks(events: DataFrame) -> DataFrame:
    """Per logged-in user: the longest run of consecutive UTC days with a play.

    Plays are first reduced to distinct (user, day), so the per-user window
    holds at most one row per calendar day however heavy the account.  Days
    of one run share ``day - row_number``; the earliest longest run is kept.
    """
    days = (star.user_plays(events)
            .select(star.user_id().alias("user_id"), utc_date("ts").alias("day"))
            .distinct())
    order = Window.partitionBy("user_id").orderBy("day")
    runs = (days.withColumn("_run", F.date_sub("day", F.row_number().over(order)))
            .groupBy("user_id", "_run")
            .agg(F.min("day").alias("start"), F.max("day").alias("end"),
                 F.count(F.lit(1)).alias("length")))
    best = runs.groupBy("user_id").agg(
        F.min(F.struct((-F.col("length")).alias("_neg"), "start", "end")).alias("_best"),
        F.sum("length").cast("long").alias("active_days"))
    return best.select("user_id", (-F.col("_best._neg")).cast("int").alias("longest_streak"),
                       F.col("_best.start").alias("streak_start"),
                       F.col("_best.end").alias("streak_end"), "active_days")


# ---------------------------------------------------------------------------
# Files

def late_rows_report(events: DataFrame) -> DataFrame:
    """Per daily log file: rows, rows of earlier days (late), of later days, oldest time."""
    per_day = (events.groupBy("source_file", utc_date("ts").alias("_day"))
               .agg(F.count(F.lit(1)).alias("_rows"), F.min("ts").alias("_oldest")))
    dated = per_day.withColumn("file_date", file_date("source_file"))
    return dated.groupBy(F.col("source_file").alias("file"), "file_date").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum(F.when(F.col("_day") < F.col("file_date"), F.col("_rows")).otherwise(0))
        .cast("long").alias("late_rows"),
        F.sum(F.when(F.col("_day") > F.col("file_date"), F.col("_rows")).otherwise(0))
        .cast("long").alias("early_rows"),
        epoch_ms_to_timestamp(F.min("_oldest")).alias("oldest"))


def repeated_lines_report(events: DataFrame) -> DataFrame:
    """Per daily log file: rows, distinct whole rows and the repeats (nulls equal)."""
    digest = row_digest([c for c in events.columns if c != "source_file"])
    copies = events.groupBy("source_file", *digest).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(F.col("source_file").alias("file")).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated"))


def event_file_audit(events: DataFrame) -> DataFrame:
    """Per log file: lines loaded and plays among them."""
    return events.groupBy(F.col("source_file").alias("file")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("page") == F.lit(star.PLAY_PAGE)).cast("long").alias("plays"))


def song_file_audit(song_records: DataFrame) -> DataFrame:
    """Per song file: records loaded and distinct song ids among them."""
    return song_records.groupBy(F.col("source_file").alias("file")).agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_distinct("song_id").cast("long").alias("songs"))


# ---------------------------------------------------------------------------
# Songs

def top_songs_by_plays(events: DataFrame, song_records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` catalogue songs played most often (ties: smaller song id), ranked from 1.

    Plays are resolved with the one-row-per-play rule (smallest matching song
    id per title, artist and duration).  Because a (title, artist, length)
    triple resolves to at most one song, plays are first reduced to counts per
    distinct triple, so the join sees distinct triples rather than every play;
    only the ``n`` winners are joined back for their title and artist.
    """
    triples = (star.plays(events).groupBy("song", "artist", "length")
               .agg(F.count(F.lit(1)).alias("_n")))
    catalogue = star.song_artist_lookup(song_records)
    lookup = first_match_lookup(catalogue,
                                ["title", "artist_name", "duration"], ["song_id"], ["song_id"])
    cond = ((F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))
            & (F.col("length") == F.col("duration")))
    counts = (triples.join(lookup, cond, "inner")
              .groupBy("song_id").agg(F.sum("_n").cast("long").alias("plays")))
    top = counts.orderBy(F.col("plays").desc(), F.col("song_id")).limit(n)
    names = catalogue.select("song_id", "title", "artist_name")
    ranked = top.join(names, "song_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("song_id")))
    return ranked.select(rank.cast("int").alias("rank"), "song_id", "title", "artist_name", "plays")


def song_match_rates(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """How each song-matching rule resolves plays: output rows and plays matched.

    Plays are first reduced to distinct (song, artist, length) with their
    counts, and each rule's candidate records to counts per match key, so the
    comparison joins small pre-aggregated frames instead of multiplying plays.
    """
    triples = (star.plays(events).groupBy("song", "artist", "length")
               .agg(F.count(F.lit(1)).alias("_n")))
    cat = song_records
    by_title = cat.groupBy(F.col("title").alias("_t1")).agg(F.count(F.lit(1)).alias("_c_title"))
    by_pair = cat.groupBy(F.col("title").alias("_t2"), F.col("artist_name").alias("_a2")).agg(
        F.count(F.lit(1)).alias("_c_pair"))
    by_triple = cat.groupBy(F.col("title").alias("_t3"), F.col("artist_name").alias("_a3"),
                            F.col("duration").alias("_d3")).agg(F.count(F.lit(1)).alias("_c_three"))
    lookup = star.song_artist_lookup(song_records)
    first = lookup.select(F.col("title").alias("_t4"), F.col("artist_name").alias("_a4"),
                          F.col("duration").alias("_d4")).distinct().withColumn("_hit", F.lit(1))
    j = (triples
         .join(by_title, F.col("song") == F.col("_t1"), "left")
         .join(by_pair, (F.col("song") == F.col("_t2")) & (F.col("artist") == F.col("_a2")), "left")
         .join(by_triple, (F.col("song") == F.col("_t3")) & (F.col("artist") == F.col("_a3"))
               & (F.col("length") == F.col("_d3")), "left")
         .join(first, (F.col("song") == F.col("_t4")) & (F.col("artist") == F.col("_a4"))
               & (F.col("length") == F.col("_d4")), "left"))
    n = F.col("_n")

    def matched(c: str):
        return F.sum(F.when(F.col(c).isNotNull(), n).otherwise(0))

    totals = j.agg(
        F.sum(n * F.coalesce(F.col("_c_title"), F.lit(0))).alias("title_rows"),
        matched("_c_title").alias("title_matched"),
        F.sum(n * F.coalesce(F.col("_c_pair"), F.lit(0))).alias("pair_rows"),
        matched("_c_pair").alias("pair_matched"),
        F.sum(n * F.greatest(F.coalesce(F.col("_c_three"), F.lit(0)), F.lit(1))).alias("three_rows"),
        matched("_c_three").alias("three_matched"),
        matched("_hit").alias("first_matched"),
        F.sum(n).alias("plays"))
    stacked = totals.selectExpr(
        "stack(4, 'title', title_rows, title_matched, plays, "
        "'title_artist', pair_rows, pair_matched, plays, "
        "'three_key', three_rows, three_matched, plays, "
        "'first_match', plays, first_matched, plays) as (rule, output_rows, matched_plays, plays)")
    return stacked.select("rule", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                    for c in ("output_rows", "matched_plays", "plays")])


def table_preview(events: DataFrame, song_records: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the one-row-per-play fact table by songplay id.

    Ids 1..n belong to the first ``n`` plays in event order.  Only plays that share
    an event key with one of those are matched to the catalogue and numbered.
    """
    keys = ["ts", "sessionId", "itemInSession", "userId"]
    # at most n rows
    first_keys = F.broadcast(star.plays(events).select(*[F.col(c).alias(f"_{c}") for c in keys])
                             .orderBy(*[f"_{c}" for c in keys]).limit(n))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
    rows = star.first_match_rows(events.join(first_keys, same, "left_semi"), song_records)
    order = [F.col(c) for c in star.FIRST_MATCH_ORDER]
    first = preview(rows, n, order)
    numbered = first.withColumn("songplay_id", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.select(*star.FACT_COLUMNS).orderBy("songplay_id")
