"""End-to-end batch loads: raw files in, star or lookup tables out.

* :func:`run_lake`       — song and log files to five Parquet folders, replaced each run.
* :func:`run_relational` — keyed merge into stored tables, one fact row per play, checked.
* :func:`run_warehouse`  — typed staging tables, then append-only star inserts.
* :func:`run_daily`      — one day's log file: per-day partitions replaced, new users added.
* :func:`run_backfill`   — the daily load for a date range in one pass, equal to day-by-day runs.
* :func:`run_serving`    — CSV exports to a quoted extract and three keyed lookup tables.

Raw JSON and CSV are parsed once per run and staged as Parquet under the
session's checkpoint folder (shared storage), so each later table reads
columnar data instead of re-parsing text, and a lost executor recomputes from
the staged copy rather than from the raw files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cadence import schemas
from cadence.functions import dated_log_key, file_date
from cadence.operators import QualityCheckError, check_not_empty, dense_sequence, join_anti, upsert_last_wins
from cadence.plans import serving, star
from cadence.plans.quality import constraint_report
from cadence.session import scratch_dir
from cadence.sources import (Store, list_files, scan_csv_text, scan_json_schema, scan_parquet, stage_json_auto,
                             stage_json_paths, write_csv_quoted, write_parquet, write_partitioned)
from cadence.sources.readers import relative_source
from cadence.sources.store import STAR_NAMES, WAREHOUSE_TABLES, TableSpec


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet under the checkpoint folder and read it back."""
    path = scratch_dir(df.sparkSession, label)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def read_song_files(spark: SparkSession, song_root: str) -> DataFrame:
    """Every ``*.json`` song file under ``song_root`` with the declared schema."""
    return scan_json_schema(spark, song_root, schemas.SONG_JSON, small_files=True)


def read_log_files(spark: SparkSession, log_root: str) -> DataFrame:
    """Every ``*.json`` log file under ``log_root`` with the declared event schema."""
    return scan_json_schema(spark, log_root, schemas.EVENT_JSON)


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table string, row_count bigint")


# ---------------------------------------------------------------------------
# lake

def run_lake(spark: SparkSession, song_root: str, log_root: str, out_root: str,
             songs_partition_by: Sequence[str] = ("year", "artist_id"),
             broadcast_rows: int | None = 2_000_000) -> DataFrame:
    """Build songs, artists, users, time and songplays as Parquet folders under ``out_root``.

    Every folder is replaced, so running twice gives the same tables.
    ``songs_partition_by`` defaults to (year, artist_id); a single ``year``
    level avoids one folder per artist on large catalogues.
    """
    songs_raw = stage(read_song_files(spark, song_root), "lake-songs")
    events = stage(read_log_files(spark, log_root), "lake-events")
    out = out_root.rstrip("/")
    write_partitioned(star.songs_all_rows(songs_raw), f"{out}/songs", list(songs_partition_by),
                      many_folders=True)
    write_parquet(star.artists_first_per_id(songs_raw), f"{out}/artists")
    write_parquet(star.users_latest_play(events), f"{out}/users")
    write_partitioned(star.time_monday_weekday(events), f"{out}/time", ["year", "month"])
    write_partitioned(star.songplays_title_join(events, songs_raw, broadcast_rows),
                      f"{out}/songplays", ["year", "month"])
    rows = [("songs", scan_parquet(spark, f"{out}/songs", schemas.SONGS, songs_partition_by).count())]
    rows += [(t, spark.read.parquet(f"{out}/{t}").count()) for t in ("artists", "users", "time", "songplays")]
    return _counts(spark, rows)


# ---------------------------------------------------------------------------
# relational

RELATIONAL_TABLES = {name: WAREHOUSE_TABLES[name] for name in STAR_NAMES}

def star_constraints(store: Store, facts_from_id: int | None = None) -> list[str]:
    """Broken keys, references, required columns and widths of a store's star tables (empty when clean).

    With ``facts_from_id`` only fact rows with ids from that value on (the rows a load just
    appended) are checked; ids before it can't repeat among them.
    """
    tables = {name: store.read(name) for name in STAR_NAMES}
    if facts_from_id is not None:
        tables["songplays"] = tables["songplays"].where(F.col("songplay_id").isNull() | (F.col("songplay_id") >= F.lit(facts_from_id)))
    broken = constraint_report(tables).where("violations > 0").collect()
    unit = {"max_length": "values"}
    return [f"{r['table']}.{r['column']}: {r['violations']} {unit.get(r['rule'], 'rows')} break its {r['rule']} constraint"
            for r in broken]


def run_relational(spark: SparkSession, song_root: str, log_root: str, store: Store,
                   check: bool = True) -> DataFrame:
    """Merge songs, artists, users and time by key into ``store``; append one fact row per play.

    Songs, artists and time are inserted only for keys not stored yet (first
    record per key); stored users keep names and gender and take the level of
    their last play; facts are appended with ids after the stored maximum.
    With ``check`` keys, references, required columns and widths are verified afterwards.
    """
    store.prepare()
    songs_raw = stage(read_song_files(spark, song_root), "rel-songs")
    events = stage(read_log_files(spark, log_root), "rel-events")

    store.append(join_anti(star.songs_first_per_id(songs_raw), store.read("songs"), ["song_id"]),
                 "songs")
    store.append(join_anti(star.artists_first_per_id(songs_raw), store.read("artists"),
                           ["artist_id"]), "artists")
    # stored times are read only for the months that the load has
    times = stage(star.time_with_day_monday(events), "rel-times")
    store.append(join_anti(times, store.read("time"), ["start_time"], within=["start_time", "year", "month"]), "time")
    store.replace(star.users_upsert_level(events, store.read("users")), "users")
    stored_max = store.max_value("songplays", "songplay_id")
    start = 1 if stored_max is None else stored_max + 1
    store.append(star.songplays_first_match(events, songs_raw, start), "songplays")
    if check:
        problems = star_constraints(store, facts_from_id=start)
        if problems:
            raise QualityCheckError("; ".join(problems))
    return store.counts(STAR_NAMES)


# ---------------------------------------------------------------------------
# warehouse

def events_from_staging(staged: DataFrame) -> DataFrame:
    """Staged events (lower-case names, timestamp, numeric user id) in the log's own shape."""
    user = F.coalesce(F.col("userid").cast("long").cast("string"), F.lit(""))
    return staged.select(
        "artist", "auth", F.col("firstname").alias("firstName"), "gender",
        F.col("iteminsession").cast("long").alias("itemInSession"),
        F.col("lastname").alias("lastName"), "length", "level", "location", "method", "page",
        "registration", F.col("sessionid").cast("long").alias("sessionId"), "song",
        F.col("status").cast("long").alias("status"), F.unix_millis("ts").alias("ts"),
        F.col("useragent").alias("userAgent"), user.alias("userId"))


def run_warehouse(spark: SparkSession, song_root: str, log_root: str, store: Store) -> DataFrame:
    """Stage raw songs and events into typed tables, then append the five star tables.

    Songs are staged by matching JSON keys to column names, events through
    the ordered list of JSON paths with epoch-millisecond time.  The staging
    tables are replaced by each run and kept for inspection; star tables are
    appended, so a second run doubles them (keys may repeat).
    """
    store.prepare()
    store.append(stage_json_auto(spark, song_root), "staging_songs")
    store.append(stage_json_paths(spark, log_root), "staging_events")
    events = events_from_staging(store.read("staging_events"))
    songs = store.read("staging_songs")
    stored_max = store.max_value("songplays", "songplay_id")
    start = 0 if stored_max is None else stored_max + 1
    store.append(star.songplays_title_artist(events, songs, start), "songplays")
    store.append(star.users_distinct_rows(events), "users")
    store.append(star.songs_all_rows(songs), "songs")
    store.append(star.artists_distinct_rows(songs), "artists")
    store.append(star.time_sunday_weekday(events), "time")
    return store.counts(["staging_events", "staging_songs", *STAR_NAMES])


# ---------------------------------------------------------------------------
# daily and backfill

def _next_songplay_id(store: Store, first: dt.date, last: dt.date) -> int:
    """First id for loads of dates ``first..last``: after the ids of earlier dates.

    If later dates are already stored, ids start after every stored id outside
    the range instead, so they never repeat.
    """
    facts = store.read("songplays")
    later = not facts.where(F.col("load_date") > F.lit(last)).isEmpty()
    if later:
        base = facts.where(~F.col("load_date").between(F.lit(first), F.lit(last)))
    else:
        base = facts.where(F.col("load_date") < F.lit(first))
    top = base.agg(F.max("songplay_id")).first()[0]
    return 0 if top is None else top + 1


def load_catalogue(store: Store, song_root: str) -> DataFrame:
    """Stage the song files and replace songs and artists with them; return the staged records.

    If the files are those that are staged already (same names, sizes and times), nothing is read or
    written.  Prepare the store with ``keep=["staging_songs"]`` for that.
    """
    files = list_files(store.spark, song_root, glob="*.json")
    seen = files.agg(F.count("*"), F.sum("length"), F.max("modified"), F.bit_xor(F.xxhash64("file", "length", "modified"))).first()
    source = " ".join(str(x) for x in seen)
    if store.source("staging_songs") != source:
        store.truncate("staging_songs")
        store.append(stage_json_auto(store.spark, song_root), "staging_songs")
        songs_raw = store.read("staging_songs")
        store.replace(star.songs_all_rows(songs_raw), "songs")
        store.replace(star.artists_distinct_rows(songs_raw), "artists")
        store.mark_source("staging_songs", source)
    return store.read("staging_songs")


def load_days(store: Store, events: DataFrame, songs_raw: DataFrame,
              dates: Sequence[dt.date]) -> None:
    """Apply the daily load for ``dates`` from staged events tagged with ``load_date``.

    Per date: the fact partition (three-key left join, whole seconds, ids
    continuing in date order) and the time partition are replaced; users not
    stored yet are appended with their rows from the earliest date holding a
    play of theirs.  Give only dates whose file was read: a date without events
    loses its facts.
    """
    if not dates:
        return
    dates = sorted(dates)
    start = _next_songplay_id(store, dates[0], dates[-1])
    rows = star.three_key_rows(events, songs_raw, carry=("load_date",))
    facts = dense_sequence(rows, "songplay_id", [F.col("load_date"), *star.three_key_order()],
                           start)
    store.replace_partitions(facts, "songplays", dates)
    times = star.time_dimension(events, whole_seconds=True, sunday_first=True, by=("load_date",))
    store.replace_partitions(times, "time", dates)

    plays = star.user_plays(events).select(
        star.user_id().alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", "load_date")
    stored = store.read("users").select("user_id")
    fresh = plays.join(stored, "user_id", "left_anti")
    first_day = fresh.groupBy("user_id").agg(F.min("load_date").alias("_first"))
    earliest = fresh.join(first_day, "user_id").where(F.col("load_date") == F.col("_first"))
    new_users = earliest.select(*star.USER_COLUMNS).distinct()
    store.append(stage(new_users, "daily-users"), "users")


# Where a day's log file lives under the log root.
DAILY_LOG_PATTERN = "log_data/{Y}/{m}/{Y}-{m}-{d}-events.json"


def _day_paths(log_root: str, dates: Sequence[dt.date], pattern: str) -> str:
    """One pattern that matches the log files of ``dates`` and no others."""
    return f"{log_root.rstrip('/')}/{{{','.join(dated_log_key(d, pattern) for d in dates)}}}"


def day_files(spark: SparkSession, log_root: str, dates: Sequence[dt.date], pattern: str = DAILY_LOG_PATTERN) -> DataFrame:
    """The log files that exist for ``dates``: ``load_date``, ``file``, ``length`` and ``modified``."""
    files = list_files(spark, _day_paths(log_root, dates, pattern), log_root)
    return files.select(file_date(F.col("file")).alias("load_date"), "*")


def _load_files(store: Store, songs_raw: DataFrame, log_root: str, files: dict[dt.date, Row], pattern: str) -> None:
    """Stage log files, apply the daily load to their dates, and record the files."""
    if not files:
        return
    spark = store.spark
    store.truncate("staging_events")
    events = (spark.read.schema(schemas.EVENT_JSON).option("mode", "FAILFAST").json(_day_paths(log_root, list(files), pattern))
              .select(*schemas.EVENT_JSON.names, file_date(relative_source(log_root)).alias("load_date")))
    store.append(events, "staging_events")
    load_days(store, store.read("staging_events"), songs_raw, list(files))
    loaded = spark.createDataFrame([(*f,) for f in files.values()], "load_date date, file string, length long, modified timestamp")
    store.append(loaded.withColumn("loaded_at", F.current_timestamp()), "loaded_files")


def run_daily(spark: SparkSession, song_root: str, log_root: str, store: Store,
              load_date: dt.date, check: bool = True,
              pattern: str = DAILY_LOG_PATTERN) -> DataFrame:
    """Load one day's log file into the daily store, then require non-empty star tables.

    Only the file named for ``load_date`` by ``pattern`` under ``log_root`` is
    staged (late rows it holds are kept; rows of that day in other files are
    not).  Loading a date again replaces its partitions, so counts do not change.
    A date without a file, be it late or removed after its load, keeps what is stored.
    """
    store.prepare(keep=["staging_songs"])
    songs_raw = load_catalogue(store, song_root)
    _load_files(store, songs_raw, log_root, {f.load_date: f for f in day_files(spark, log_root, [load_date], pattern).collect()}, pattern)
    if check:
        check_not_empty(spark, {t: store.read(t) for t in STAR_NAMES}, raise_on_failure=True)
    return store.counts(STAR_NAMES)


def _dates(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def run_backfill(spark: SparkSession, song_root: str, log_root: str, store: Store,
                 first: dt.date, last: dt.date, dates_per_batch: int | None = None,
                 force: bool = False, pattern: str = DAILY_LOG_PATTERN) -> DataFrame:
    """Run the daily load for every date in ``first..last`` as one pass (or a few).

    The result equals running :func:`run_daily` for each date in ascending
    order.  ``loaded_files`` records each file with its size and time.  A stopped run
    therefore resumes at the first unfinished date, and a repeated one changes
    nothing, while files that arrived late or were delivered again are loaded.
    Dates whose file was removed after its load keep their rows.  ``force`` reloads
    every file.  ``dates_per_batch`` splits
    the range into consecutive batches, each one job, for finer resume points.
    """
    store.prepare(keep=["staging_songs"])
    files = {f.load_date: f for f in day_files(spark, log_root, _dates(first, last), pattern).collect()}
    done = store.read("loaded_files").where(F.col("load_date").between(F.lit(first), F.lit(last)))
    latest = done.groupBy("load_date").agg(F.max_by(F.struct("length", "modified"), "loaded_at").alias("file")).collect()
    loaded = {} if force else {r.load_date: tuple(r.file) for r in latest}
    pending = sorted(d for d, f in files.items() if loaded.get(d) != (f.length, f.modified))
    songs_raw = load_catalogue(store, song_root)
    size = dates_per_batch or max(len(pending), 1)
    for i in range(0, len(pending), size):
        _load_files(store, songs_raw, log_root, {d: files[d] for d in pending[i:i + size]}, pattern)
    return star_counts_by_date(store, first, last)


def star_counts_by_date(store: Store, first: dt.date, last: dt.date) -> DataFrame:
    """(table, load_date, row_count): facts and time per load date, other tables whole."""
    spark = store.spark
    per_date = []
    for table in ("songplays", "time"):
        per_date.append(store.read(table)
                        .where(F.col("load_date").between(F.lit(first), F.lit(last)))
                        .groupBy("load_date").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                        .select(F.lit(table).alias("table"), "load_date", "row_count"))
    whole = spark.createDataFrame([(t, None, store.count(t)) for t in ("users", "songs", "artists")],
                                  "table string, load_date date, row_count bigint")
    return reduce(DataFrame.unionByName, per_date + [whole])


# ---------------------------------------------------------------------------
# serving

# A keyed table is stored in ranges of its key, and a load rewrites only the ranges that it has rows for.
KEY_RANGE = "key_range"


def _number_range(column: str, width: int) -> Column:
    return F.coalesce(F.floor(F.col(column) / width), F.lit(-1)).cast("long")


def serving_layout(keys_per_range: int = 100_000, song_ranges: int = 64) -> dict[str, tuple]:
    """Per keyed table: builder, schema, key columns (the first is the partition key) and range of a row.

    Session and user numbers grow with time, so a day's rows lie in few ranges; titles are dealt by hash.
    """
    return {
        "session_items": (serving.session_items_table, schemas.SESSION_ITEMS, ["sessionid", "itemInSession"],
                          _number_range("sessionid", keys_per_range)),
        "user_session_items": (serving.user_session_items_table, schemas.USER_SESSION_ITEMS, ["userid", "sessionid", "itemInSession"],
                               _number_range("userid", keys_per_range)),
        "song_listeners": (serving.song_listeners_table, schemas.SONG_LISTENERS, ["song", "userid"],
                           F.pmod(F.xxhash64("song"), F.lit(song_ranges))),
    }


def run_serving(spark: SparkSession, csv_root: str, database: str, extract_path: str,
                location: str | None = None, layout: dict[str, tuple] | None = None) -> DataFrame:
    """Consolidate the CSV exports into a quoted extract and three keyed lookup tables.

    Each keyed table is stored in ranges of its partition key, sorted by its
    clustering key.  A stored row whose key arrives again is replaced, so
    loading the same files twice leaves the tables unchanged.  Ranges without new rows keep
    their files, and a load that fails keeps all.  Give a database the same ``layout`` every time.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    text = stage(scan_csv_text(spark, csv_root), "serving-csv")
    write_csv_quoted(serving.play_extract(text), extract_path)
    rows = [("play_extract", spark.read.option("header", "true").csv(extract_path).count())]
    layout = layout or serving_layout()
    store = Store(spark, database, location, {
        table: TableSpec(StructType([*schema.fields, StructField(KEY_RANGE, LongType(), True)]), (KEY_RANGE,))
        for table, (_, schema, _, _) in layout.items()})
    store.prepare()
    for table, (build, schema, keys, key_range) in layout.items():
        incoming = stage(build(text).withColumn(KEY_RANGE, key_range), f"serving-{table}")
        touched = [r[0] for r in incoming.select(KEY_RANGE).distinct().collect()]
        stored = store.read(table).where(F.col(KEY_RANGE).isin(touched))
        merged = upsert_last_wins(stored, incoming, [*keys, KEY_RANGE], []).repartitionByRange(KEY_RANGE, *keys)
        store.write_partitions(merged.sortWithinPartitions(KEY_RANGE, *keys), table)
        rows.append((table, store.count(table)))
    return _counts(spark, rows)


__all__ = [
    "stage", "read_song_files", "read_log_files", "run_lake", "RELATIONAL_TABLES",
    "star_constraints", "run_relational", "events_from_staging", "run_warehouse", "load_catalogue", "load_days", "day_files",
    "run_daily", "run_backfill", "star_counts_by_date", "serving_layout", "run_serving",
]
