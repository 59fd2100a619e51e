"""Readers and writers on small files built here, and plan properties of key queries.

All names, titles and values in these files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from cadence import schemas
from cadence.plans import queries, star
from cadence.plans.inputs import Inputs
from cadence.sources import (scan_csv_text, scan_json_schema, stage_dated, stage_json_auto,
                             stage_json_paths, write_csv_quoted)


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


SONG = {"song_id": "SO1", "title": "Tëst, \"quoted\"", "duration": 187.5125, "year": 0,
        "num_songs": 1, "artist_id": "AR1", "artist_name": "Band", "artist_latitude": None,
        "artist_longitude": None, "artist_location": ""}


def test_song_files_are_found_at_any_depth_and_only_json(spark, tmp_root):
    _write(f"{tmp_root}/song_data/A/B/C/TR1.json", [json.dumps(SONG)])
    _write(f"{tmp_root}/song_data/A/TR2.json",
           [json.dumps(dict(SONG, song_id="SO2")), json.dumps(dict(SONG, song_id="SO3"))])
    _write(f"{tmp_root}/song_data/notes.txt", ["{\"song_id\": \"nope\"}"])
    df = scan_json_schema(spark, tmp_root, schemas.SONG_JSON)
    rows = sorted((r.song_id, r.source_file, r.year, r.artist_location, r.artist_latitude)
                  for r in df.collect())
    assert rows == [("SO1", "song_data/A/B/C/TR1.json", 0, "", None),
                    ("SO2", "song_data/A/TR2.json", 0, "", None),
                    ("SO3", "song_data/A/TR2.json", 0, "", None)]


def test_staging_by_name_ignores_unknown_and_nulls_missing_keys(spark, tmp_root):
    rec = dict(SONG, genre="rock")
    del rec["artist_location"]
    _write(f"{tmp_root}/s/TR1.json", [json.dumps(rec)])
    row = stage_json_auto(spark, tmp_root).first()
    assert row.artist_location is None and row.title == SONG["title"]
    assert "genre" not in stage_json_auto(spark, tmp_root).columns


EVENT = {"artist": "Band", "auth": "Logged In", "firstName": "Ann", "gender": "F",
         "itemInSession": 0, "lastName": "Lee", "length": 100.5, "level": "free",
         "location": "Town, ST", "method": "PUT", "page": "NextSong", "registration": 1.5e12,
         "sessionId": 3, "song": "Tune", "status": 200, "ts": 1541200000123,
         "userAgent": "\"Agent\"", "userId": "12"}


def test_staging_by_json_paths(spark, tmp_root):
    _write(f"{tmp_root}/log_data/2018/11/2018-11-01-events.json",
           [json.dumps(EVENT), json.dumps(dict(EVENT, userId="", firstName=None))])
    rows = sorted(stage_json_paths(spark, tmp_root).collect(), key=lambda r: r.userid or 0)
    assert rows[0].userid is None and rows[0].firstname is None
    assert rows[1].userid == 12.0
    assert rows[1].ts == dt.datetime(2018, 11, 2, 23, 6, 40, 123000)


def test_stage_one_dated_file(spark, tmp_root):
    _write(f"{tmp_root}/log_data/2018/11/2018-11-02-events.json",
           [json.dumps(dict(EVENT, ts=1541110000123))])  # a late row from the day before
    _write(f"{tmp_root}/log_data/2018/11/2018-11-01-events.json", [json.dumps(EVENT)] * 3)
    staged = stage_dated(spark, tmp_root, dt.date(2018, 11, 2)).collect()
    assert len(staged) == 1 and staged[0].load_date == dt.date(2018, 11, 2)
    assert stage_dated(spark, tmp_root, dt.date(2018, 11, 9)).count() == 0


def test_quoted_csv_round_trip_keeps_text_exactly(spark, tmp_root):
    values = [("Comma, inside", 'He said ""hi""', "  padded  ", "Motörhead ünïcode", "")]
    cols = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame(values, ", ".join(f"{c} string" for c in cols))
    write_csv_quoted(df, f"{tmp_root}/out")
    back = scan_csv_text(spark, f"{tmp_root}/out", columns=cols, with_source=False)
    assert [tuple(r) for r in back.collect()] == values
    text = "".join(open(os.path.join(f"{tmp_root}/out", f)).read()
                   for f in os.listdir(f"{tmp_root}/out") if f.endswith(".csv"))
    assert '"Comma, inside"' in text and '"He said """"hi"""""' in text


def test_title_join_broadcasts_a_bounded_catalogue(spark, data_dir):
    root = str(data_dir / "sf0.001")
    inputs = Inputs(spark, root)
    bounded = star.title_join_rows(inputs.activity_log, inputs.song_records)
    assert "strategy=broadcast" in plan_text(bounded, "extended")
    capped = star.title_join_rows(inputs.activity_log, inputs.song_records, broadcast_rows=3)
    assert "strategy=broadcast" not in plan_text(capped, "extended")


def test_no_python_in_query_plans(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for name in ("songplays_first_match", "level_changes", "session_summary",
                 "users_upsert_level", "song_match_rates"):
        plan = plan_text(getattr(queries, name)(spark, root))
        assert "Python" not in plan, name


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = queries.daily_active_users(spark, str(data_dir / "sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<page:string,ts:bigint,userId:string>" in plan


def test_malformed_lines_fail_the_read(spark, tmp_root):
    import pytest
    from cadence.sources import scan_json_infer
    _write(f"{tmp_root}/log_data/2018/11/2018-11-01-events.json",
           [json.dumps(EVENT), '{"artist": "broken", "ts": '])  # deliberately cut short
    with pytest.raises(Exception):
        scan_json_infer(spark, tmp_root).collect()
    with pytest.raises(Exception):
        scan_json_schema(spark, tmp_root, schemas.EVENT_JSON).collect()


def test_typed_csv_turns_empty_fields_into_nulls(spark, tmp_root):
    from cadence.sources import read_event_csv_typed
    header = ",".join(schemas.EVENT_CSV_COLUMNS)
    row = {c: "" for c in schemas.EVENT_CSV_COLUMNS}
    row.update(artist="Band, The", song='Say ""hi""', ts="1.54111E+12", userId="39",
               sessionId="7", itemInSession="2", length="1.5")
    line = ",".join(f'"{v}"' if ("," in v or '"' in v) else v for v in row.values())
    _write(f"{tmp_root}/event_data/2018-11-01-events.csv", [header, line])
    r = read_event_csv_typed(spark, tmp_root).first()
    assert (r.artist, r.song, r.ts, r.userId, r.sessionId, r.length) == \
        ("Band, The", 'Say "hi"', 1541110000000, 39, 7, 1.5)
    assert r.firstName is None and r.status is None and r.registration is None
    assert r.source_file == "event_data/2018-11-01-events.csv"


def test_multi_line_records(spark, tmp_root):
    _write(f"{tmp_root}/j/TR1.json", [json.dumps(SONG, indent=2)])
    df = scan_json_schema(spark, f"{tmp_root}/j", schemas.SONG_JSON, multi_line=True)
    assert [r.song_id for r in df.collect()] == ["SO1"]
    _write(f"{tmp_root}/c/x.csv", ["a,b", '"line one\nline two",2'])
    back = scan_csv_text(spark, f"{tmp_root}/c", columns=["a", "b"], with_source=False,
                         multi_line=True)
    assert [tuple(r) for r in back.collect()] == [("line one\nline two", "2")]


def test_failed_clustered_write_keeps_earlier_rows(spark, tmp_root):
    import uuid
    import pytest
    from cadence.sources import write_clustered
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_root}/{db}'")
    write_clustered(spark.range(3).toDF("k"), f"`{db}`.`kept`", "k", [])
    broken = spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("broken")).cast("long")).alias("k"))
    with pytest.raises(Exception, match="broken"):
        write_clustered(broken, f"`{db}`.`kept`", "k", [])
    assert spark.table(f"{db}.kept").count() == 3


def test_partitioned_overwrite_drops_partitions_that_are_gone(spark, tmp_root):
    from cadence.sources import write_partitioned
    key = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, "dynamic")
    try:
        for n in (2, 1):
            write_partitioned(spark.range(n).selectExpr("id", "id as part"), f"{tmp_root}/p", ["part"])
    finally:
        spark.conf.unset(key)
    assert spark.read.parquet(f"{tmp_root}/p").count() == 1


def test_malformed_lines_fail_on_top_level_and_nested_paths(spark, tmp_root):
    import pytest
    from pyspark.sql.types import StringType, StructField, StructType
    _write(f"{tmp_root}/bad/x.json", ['{"a": {"b": "1"}}', '{"a": {"b":'])  # cut off for the test
    schema = StructType([StructField("v", StringType())])
    for path in ("$.a", "$.a.b"):
        with pytest.raises(Exception, match="malformed JSON line"):
            stage_json_paths(spark, f"{tmp_root}/bad", [path], schema).collect()


def test_source_file_survives_escaped_characters(spark, tmp_root):
    root = f"{tmp_root}/with space"
    _write(f"{root}/song_data/a b/x%y+z.json", [json.dumps(SONG)])
    df = scan_json_schema(spark, root, schemas.SONG_JSON)
    assert [r.source_file for r in df.collect()] == ["song_data/a b/x%y+z.json"]


def test_staging_through_nested_json_paths(spark, tmp_root):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType
    _write(f"{tmp_root}/n/x.json", [json.dumps({"who": {"name": "Ann"}, "at": 1541200000123,
                                                "score": "2.5"}),
                                    json.dumps({"who": {}, "at": None, "score": ""})])
    schema = StructType([StructField("name", StringType()), StructField("at", TimestampType()),
                         StructField("score", DoubleType())])
    df = stage_json_paths(spark, f"{tmp_root}/n", ["$.who.name", "$.at", "$.score"], schema,
                          epoch_ms_columns=("at",))
    rows = sorted((tuple(r) for r in df.collect()), key=lambda r: r[0] or "")
    assert rows == [(None, None, None),
                    ("Ann", dt.datetime(2018, 11, 2, 23, 6, 40, 123000), 2.5)]


def test_failed_database_export_leaves_the_earlier_rows(spark):
    import uuid

    from cadence.sources import write_jdbc
    url = f"jdbc:derby:memory:t_{uuid.uuid4().hex[:10]};create=true"
    write_jdbc(spark.range(5).selectExpr("id", "'a' name"), url, "plays")
    broken = spark.range(100).repartition(2).selectExpr("id", "if(id < 99, 'b', raise_error('made to fail')) name")
    for mode in ("overwrite", "append"):
        with pytest.raises(Exception, match="made to fail"):
            write_jdbc(broken, url, "plays", mode=mode, batch_size=1)
        assert {(r[0], r[1]) for r in spark.read.jdbc(url, "plays").collect()} == {(i, "a") for i in range(5)}
    write_jdbc(spark.range(2).selectExpr("id", "'c' name"), url, "plays", mode="append")
    assert spark.read.jdbc(url, "plays").count() == 7
    write_jdbc(spark.range(2).selectExpr("id", "'c' name"), url, "plays")
    assert spark.read.jdbc(url, "plays").count() == 2
    tables = spark.read.format("jdbc").option("url", url).option("query", "SELECT tablename FROM sys.systables WHERE tabletype = 'T'").load()
    assert [r[0] for r in tables.collect()] == ["PLAYS"]


def test_small_files_are_listed_and_read_by_tasks(spark, tmp_root):
    from cadence.sources import list_files
    root = f"{tmp_root}/small files"
    _write(f"{root}/TR0.json", ["", json.dumps([SONG, SONG | {"song_id": "SO2"}])])
    _write(f"{root}/a b/B/C/D/E/x%y+z.json", [json.dumps(SONG), json.dumps(SONG | {"year": 1999})])
    _write(f"{root}/a b/empty.json", [])
    for left_out in ("a b/notes.txt", "a b/.TR1.json", "_old/TR1.json"):
        _write(f"{root}/{left_out}", ["no record"])
    df, files = scan_json_schema(spark, root, small_files=True), list_files(spark, root, glob="*.json")
    by_spark = scan_json_schema(spark, root)
    assert df.schema == by_spark.schema
    assert sorted(map(repr, df.collect())) == sorted(map(repr, by_spark.collect())) and df.count() == 4
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(root)
    assert {(r.length, r.modified) for r in files.collect()} == {(r[0], r[1]) for r in found.select("length", "modificationTime").collect()}
    assert {r.file for r in files.collect()} == {"TR0.json", "a b/B/C/D/E/x%y+z.json"}
    assert not df.inputFiles() and not files.inputFiles()  # Spark's driver holds no list of them
    _write(f"{root}/cut.json", ['{"song_id": '])  # cut off for the test
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        scan_json_schema(spark, root, small_files=True).collect()


def test_many_folders_get_one_file_each(spark, tmp_root):
    import glob
    from cadence.sources import scan_parquet, write_partitioned
    rows = [(i, year, artist) for i in range(20) for year in (0, 1999, None) for artist in ("A/B: 1%", "ÄR=2", " x", None)]
    df = spark.createDataFrame(rows, "n long, year int, artist string").repartition(5)
    for part in (df, df.where("n < 10")):
        write_partitioned(part, f"{tmp_root}/many", ["year", "artist"], many_folders=True)
    back = scan_parquet(spark, f"{tmp_root}/many", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.where("n < 10").collect()))
    assert len(glob.glob(f"{tmp_root}/many/*/*/*.parquet")) == 12 and glob.glob(f"{tmp_root}/many/_SUCCESS")
    by_tasks = scan_parquet(spark, f"{tmp_root}/many", df.schema, ["year", "artist"])
    assert by_tasks.schema == df.schema and sorted(map(repr, by_tasks.collect())) == sorted(map(repr, back.collect()))
    assert not by_tasks.inputFiles()  # Spark's driver holds no list of them
