"""How listeners behave over time: history, return visits, load peaks, feedback and cancellations.

One account may hold a large share of all events, so nothing here orders all events of a user in
one task.  Events are first reduced within chunks (a user's day, an hour, a stretch of a session);
only what is left of each chunk meets in a second, small step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import epoch_ms_to_timestamp, floor_div
from cadence.functions.time import MS_PER_DAY, MS_PER_HOUR
from cadence.operators.dedupe import distinct_narrow
from cadence.plans import star

CANCELLED_PAGE = "Cancellation Confirmation"
FEEDBACK_PAGES = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}


def distinct_events(events: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` of the events without repeats; a line that two files hold is one event."""
    return distinct_narrow(events.drop("source_file"), keep)


def _pages(page: str) -> Column:
    return F.count_if(F.col("page") == F.lit(page)).cast("long")


def users_history(events: DataFrame, known_users: DataFrame) -> DataFrame:
    """One row per period in which a user's name, gender and level stayed the same.

    The stored row comes first and has no start time; plays follow in event order.  A row equal to
    the one before it starts no period, so such rows go within each user's day first, and what is
    left is compared once more across days.
    """
    attributes = ["first_name", "last_name", "gender", "level"]
    stored = star.stored_users(known_users).select(
        "user_id", *attributes, F.lit(0).alias("_source"),
        *[F.lit(None).cast("long").alias(c) for c in star.EVENT_ORDER])
    played = star.user_plays(events).select(
        star.user_id().alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", F.lit(1).alias("_source"), *star.EVENT_ORDER)
    order = ["_source", *star.EVENT_ORDER, "level", "first_name", "last_name", "gender"]

    def changes(rows: DataFrame, *within: str | Column) -> DataFrame:
        now = F.struct(*attributes)
        before = F.lag(now).over(Window.partitionBy(*within).orderBy(*order))
        return rows.withColumn("_same", now.eqNullSafe(before)).where(~F.col("_same")).drop("_same")

    periods = changes(changes(stored.unionByName(played), "user_id", floor_div("ts", MS_PER_DAY)), "user_id")
    by_user = Window.partitionBy("user_id").orderBy(*order)
    following = F.lead("ts").over(by_user)
    return periods.select(
        "user_id", F.row_number().over(by_user).alias("version"), *attributes,
        epoch_ms_to_timestamp("ts").alias("valid_from"), epoch_ms_to_timestamp(following).alias("valid_to"),
        F.lead("_source").over(by_user).isNull().alias("is_current"))


def listener_retention(events: DataFrame) -> DataFrame:
    """Per week of first play, how many of its listeners played in each later week.

    Weeks start on Monday, UTC.  Every cohort has a row for each week up to the last one with a
    play, also where nobody of it came back.
    """
    to_monday = 3 * MS_PER_DAY  # the epoch began on a Thursday
    week = floor_div(F.col("ts") + F.lit(to_monday), 7 * MS_PER_DAY)
    plays = star.user_plays(events)
    weeks = plays.select("userId", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("userId"))
    active = weeks.withColumn("cohort", cohort).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("users"))
    by_cohort = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("week", "users"))).alias("active"))
    last = plays.agg(F.max(week)).scalar()
    grid = by_cohort.select("cohort", "active", F.explode(F.sequence("cohort", last)).alias("week"))
    users = F.try_element_at("active", F.col("cohort"))
    back = F.coalesce(F.try_element_at("active", F.col("week")), F.lit(0).cast("long"))
    return grid.select(
        F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).cast("int").alias("weeks_since"),
        users.alias("cohort_users"), back.alias("active_users"), (back / users).alias("retention"))


def peak_streams(events: DataFrame) -> DataFrame:
    """Per UTC day, the most songs playing at one moment and the first moment with that many.

    A play runs from its start for its whole seconds, the end left out.  It counts on every day it
    touches.  Starts and ends are added up per moment, then as running sums within each hour; the
    day's hours are put together from one row each.
    """
    plays = distinct_events(star.plays(events), ["ts", "length"]).where((F.col("length") >= 1) & (F.col("length") < F.lit(float("inf"))))
    runs = plays.select(F.col("ts").alias("start"), (F.col("ts") + F.floor("length") * 1000).alias("end"))
    days = F.sequence(floor_div("start", MS_PER_DAY), floor_div(F.col("end") - 1, MS_PER_DAY))
    midnight = F.col("day") * MS_PER_DAY
    parts = runs.select("start", "end", F.explode(days).alias("day")).select(
        "day", F.explode(F.array(
            F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change")),
            F.struct(F.least("end", midnight + MS_PER_DAY).alias("at"), F.lit(-1).alias("change")))).alias("edge"))
    moments = (parts.groupBy("day", floor_div("edge.at", MS_PER_HOUR).alias("hour"), F.col("edge.at").alias("at"))
               .agg(F.sum("edge.change").alias("change")))
    running = F.sum("change").over(Window.partitionBy("day", "hour").orderBy("at"))
    hours = moments.withColumn("playing", running).groupBy("day", "hour").agg(
        F.sum("change").alias("change"), F.max(F.struct("playing", (-F.col("at")).alias("earliest"))).alias("peak"))
    earlier = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = hours.select("day", (F.col("peak.playing") + carried).alias("playing"), "peak.earliest")
    best = peaks.groupBy("day").agg(F.max(F.struct("playing", "earliest")).alias("best"))
    return best.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                       F.col("best.playing").alias("peak_streams"),
                       epoch_ms_to_timestamp(-F.col("best.earliest")).alias("peak_at"))


def song_feedback(events: DataFrame, stretch: int = 1000) -> DataFrame:
    """Per song text played by logged-in users: plays, thumbs up, thumbs down and playlist additions.

    Feedback names no song; it belongs to the last play before it in its session.  That play is
    looked for in the same ``stretch`` of item numbers, else in the stretches before it, each
    of which hands on one play.  Feedback without an item number or an earlier play isn't counted.
    """
    pages = [star.PLAY_PAGE, *FEEDBACK_PAGES.values()]
    rows = distinct_narrow(events.where((F.col("userId") != F.lit("")) & F.col("page").isin(pages)),
                           ["sessionId", "userId", "itemInSession", "page", "ts", "song", "artist"])
    is_play = F.col("page") == F.lit(star.PLAY_PAGE)
    play = F.when(is_play, F.struct("itemInSession", "ts", "song", "artist"))
    session = ["sessionId", "userId", "stretch"]
    items = rows.where(F.col("itemInSession").isNotNull()).select(
        "sessionId", "userId", "itemInSession", "page", floor_div("itemInSession", stretch).alias("stretch"), play.alias("play"))
    below = Window.partitionBy(*session).orderBy("itemInSession").rangeBetween(Window.unboundedPreceding, -1)
    feedback = items.withColumn("near", F.max("play").over(below)).where(~is_play)
    earlier = (Window.partitionBy("sessionId", "userId").orderBy("stretch")
               .rowsBetween(Window.unboundedPreceding, -1))
    handed_on = items.groupBy(*session).agg(F.max("play").alias("last")).select(
        *session, F.max("last").over(earlier).alias("far"))
    same = [feedback[c].eqNullSafe(handed_on[c]) for c in session]
    liked = feedback.join(handed_on, same).select("page", F.coalesce("near", "far").alias("play")).where("play is not null")
    counted = rows.where(is_play).select("song", "artist", "page").unionByName(liked.select("play.song", "play.artist", "page"))
    return counted.groupBy("song", "artist").agg(
        _pages(star.PLAY_PAGE).alias("plays"), *[_pages(page).alias(name) for name, page in FEEDBACK_PAGES.items()])


def churn_features(events: DataFrame, snapshots: Sequence[dt.date], days: int = 14) -> DataFrame:
    """Per snapshot and user: behaviour in the ``days`` before, and whether they cancel in as many days after.

    Users who cancelled before the snapshot are left out.  The outcome is null for the latest
    snapshot, whose future is unknown.  Up to 62 days fit the bitmap of active days.
    """
    if not 1 <= days <= 62:
        raise ValueError("days must be between 1 and 62")
    epoch = dt.date(1970, 1, 1)
    starts = {(s - epoch).days * MS_PER_DAY for s in snapshots}
    span = days * MS_PER_DAY
    users = events.where(F.col("userId") != F.lit(""))
    at = F.col("snapshot")
    dates = F.array(*[F.lit(s).cast("long") for s in sorted(starts)])
    recent = distinct_events(users.where(F.col("ts").between(min(starts) - span, max(starts) - 1)),
                             ["ts", "userId", "sessionId", "page", "level"])
    seen = recent.withColumn("snapshot", F.explode(F.filter(dates, lambda s: (F.col("ts") < s) & (F.col("ts") >= s - span))))
    day_bit = F.expr(f"shiftleft(1L, cast((snapshot - 1 - ts) div {MS_PER_DAY} as int))")
    counts = {"plays": star.PLAY_PAGE, "thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "adverts": "Roll Advert"}
    sessions = seen.groupBy("snapshot", "userId", "sessionId").agg(
        *[_pages(page).alias(name) for name, page in counts.items()], F.bit_or(day_bit).alias("days"),
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("level") == F.lit("paid")).alias("paid"))
    behaviour = sessions.groupBy("snapshot", "userId").agg(
        *[F.sum(c).alias(c) for c in counts], F.count("sessionId").alias("sessions"),
        F.bit_count(F.bit_or("days")).cast("long").alias("active_days"), (F.sum("paid") / F.sum("rows")).alias("paid_share"))
    left = users.where(F.col("page") == F.lit(CANCELLED_PAGE)).groupBy("userId").agg(F.min("ts").alias("left_at"))
    known = behaviour.join(left, "userId", "left").where(F.col("left_at").isNull() | (F.col("left_at") >= at))
    leaves = F.coalesce(F.col("left_at") < at + span, F.lit(False))
    return known.select(
        F.date_from_unix_date(floor_div(at, MS_PER_DAY).cast("int")).alias("snapshot"), star.user_id().alias("user_id"),
        *counts, "sessions", "active_days", "paid_share", F.when(at < max(starts), leaves).alias("cancelled"))
