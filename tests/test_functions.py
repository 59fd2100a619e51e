"""Column expressions: exact integer arithmetic on epoch times, UTC parts, lenient casts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadence.functions import (blank_to_null, calendar_parts, dated_log_key, epoch_ms_to_second,
                               epoch_ms_to_timestamp, file_date, floor_div, scientific_to_long,
                               text_to_int, utc_date, utc_hour)


def test_floor_division_and_utc_parts_before_and_after_1970(spark):
    df = spark.createDataFrame([(-1,), (-1000,), (-1001,), (0,), (1_541_105_830_796,)], "ts long")
    rows = df.select("ts", floor_div("ts", 1000).alias("s"), utc_hour("ts").alias("h"),
                     utc_date("ts").alias("d"), epoch_ms_to_second("ts").alias("sec"),
                     epoch_ms_to_timestamp("ts").alias("ms")).collect()
    got = {r.ts: (r.s, r.h, r.d) for r in rows}
    assert got[-1] == (-1, 23, dt.date(1969, 12, 31))
    assert got[-1000] == (-1, 23, dt.date(1969, 12, 31))
    assert got[-1001] == (-2, 23, dt.date(1969, 12, 31))
    assert got[0] == (0, 0, dt.date(1970, 1, 1))
    assert got[1_541_105_830_796] == (1_541_105_830, 20, dt.date(2018, 11, 1))
    last = [r for r in rows if r.ts == 1_541_105_830_796][0]
    assert last.sec == dt.datetime(2018, 11, 1, 20, 57, 10)
    assert last.ms == dt.datetime(2018, 11, 1, 20, 57, 10, 796000)


def test_calendar_parts_shapes(spark):
    df = spark.createDataFrame([(1_541_289_600_000,)], "ts long")  # Sunday 2018-11-04
    monday = df.select(*[c.alias(n) for n, c in calendar_parts("ts", with_day=False).items()])
    assert monday.columns == ["hour", "week", "month", "year", "weekday"]
    assert tuple(monday.first()) == (0, 44, 11, 2018, 6)
    sunday = df.select(*[c.alias(n) for n, c in calendar_parts("ts", sunday_first=True).items()])
    assert tuple(sunday.first()) == (0, 4, 44, 11, 2018, 0)


def test_file_dates_and_dated_keys(spark):
    df = spark.createDataFrame([("log_data/2018/11/2018-11-02-events.json",), ("notes.txt",)],
                               "p string")
    assert [r.d for r in df.select(file_date("p").alias("d")).collect()] == \
        [dt.date(2018, 11, 2), None]
    assert dated_log_key(dt.date(2018, 1, 2)) == "log_data/2018/01/2018-01-02-events.json"


def test_lenient_text_casts(spark):
    df = spark.createDataFrame([("39",), ("",), ("x",), ("1.79697E+12",)], "t string")
    rows = df.select(text_to_int("t").alias("i"), blank_to_null("t").alias("b"),
                     scientific_to_long("t").alias("l")).collect()
    assert [r.i for r in rows] == [39, None, None, None]
    assert [r.b for r in rows] == ["39", None, "x", "1.79697E+12"]
    assert rows[3].l == 1_796_970_000_000 and rows[0].l == 39
    assert df.where(F.col("t") == "").count() == 1
