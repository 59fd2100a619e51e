"""Daily, backfill and streaming loads on small hand-built files.

Names, titles and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import uuid
from collections import Counter

from cadence.plans import jobs
from cadence.sources import DAILY_TABLES, Store

NOV1 = 1_541_030_400_000  # 2018-11-01 00:00 UTC in epoch milliseconds
DAY_MS = 86_400_000

SONG = {"song_id": "SO1", "title": "Tune", "duration": 100.5, "year": 2001, "num_songs": 1,
        "artist_id": "AR1", "artist_name": "Band", "artist_latitude": None,
        "artist_longitude": None, "artist_location": "Town"}


def play(ts: int, user: str, item: int, **kw) -> dict:
    base = {"artist": "Band", "auth": "Logged In", "firstName": "Ann", "gender": "F",
            "itemInSession": item, "lastName": "Lee", "length": 100.5, "level": "free",
            "location": "Town, ST", "method": "PUT", "page": "NextSong", "registration": 1.5e12,
            "sessionId": 1, "song": "Tune", "status": 200, "ts": ts, "userAgent": "\"Agent\"",
            "userId": user}
    base.update(kw)
    return base


def write_day(root: str, day: dt.date, rows: list[dict]) -> str:
    path = f"{root}/log_data/{day:%Y}/{day:%m}/{day:%Y-%m-%d}-events.json"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("".join(json.dumps(r) + "\n" for r in rows))
    return path


def setup(tmp_root: str) -> tuple[str, str]:
    songs = f"{tmp_root}/songs"
    os.makedirs(f"{songs}/song_data/A", exist_ok=True)
    with open(f"{songs}/song_data/A/TR1.json", "w") as fh:
        fh.write(json.dumps(SONG) + "\n")
    logs = f"{tmp_root}/logs"
    write_day(logs, dt.date(2018, 11, 1), [play(NOV1 + 1000, "1", 0), play(NOV1 + 2000, "2", 1)])
    # The second file also holds a late play from the first day.
    write_day(logs, dt.date(2018, 11, 2), [play(NOV1 + DAY_MS + 5, "1", 2, level="paid"),
                                           play(NOV1 + 3000, "3", 3, firstName="Cy")])
    write_day(logs, dt.date(2018, 11, 3), [play(NOV1 + 2 * DAY_MS, "2", 4, song="Other")])
    return songs, logs


def store_for(spark, tmp_root: str) -> Store:
    name = f"t_{uuid.uuid4().hex[:8]}"
    store = Store(spark, name, f"{tmp_root}/{name}", dict(DAILY_TABLES))
    store.prepare()
    return store


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_daily_reload_adds_nothing_and_keeps_late_rows(spark, tmp_root):
    songs, logs = setup(tmp_root)
    store = store_for(spark, tmp_root)
    first = bag(jobs.run_daily(spark, songs, logs, store, dt.date(2018, 11, 2)))
    again = bag(jobs.run_daily(spark, songs, logs, store, dt.date(2018, 11, 2)))
    assert first == again
    facts = store.read("songplays").collect()
    assert len(facts) == 2 and {r.load_date for r in facts} == {dt.date(2018, 11, 2)}
    assert {r.start_time.date() for r in facts} == {dt.date(2018, 11, 1), dt.date(2018, 11, 2)}


def _deliver(logs: str, watch: str, path: str, age_days: int = 0) -> None:
    target = os.path.join(watch, os.path.relpath(path, logs))
    os.makedirs(os.path.dirname(target), exist_ok=True)
    shutil.copyfile(path, target)
    if age_days:
        then = os.path.getmtime(target) - age_days * 86400
        os.utime(target, (then, then))


def _log_files(logs: str) -> list[str]:
    return sorted(os.path.join(folder, n) for folder, _, names in os.walk(f"{logs}/log_data") for n in names)


def test_backfill_loads_a_file_that_arrives_later(spark, tmp_root):
    songs, logs = setup(tmp_root)
    first, last = dt.date(2018, 11, 1), dt.date(2018, 11, 4)
    whole = bag(jobs.run_backfill(spark, songs, logs, store_for(spark, tmp_root), first, last))
    arriving, store, files = f"{tmp_root}/arriving", store_for(spark, tmp_root), _log_files(logs)
    for path in files[:-1]:
        _deliver(logs, arriving, path)
    assert bag(jobs.run_backfill(spark, songs, arriving, store, first, last)) != whole
    _deliver(logs, arriving, files[-1])
    for _ in range(2):
        assert bag(jobs.run_backfill(spark, songs, arriving, store, first, last)) == whole


def test_a_removed_file_keeps_its_facts_and_a_new_delivery_replaces_them(spark, tmp_root):
    songs, logs = setup(tmp_root)
    store, first, last = store_for(spark, tmp_root), dt.date(2018, 11, 1), dt.date(2018, 11, 3)
    for day in jobs._dates(first, last):
        jobs.run_daily(spark, songs, logs, store, day)
    facts = bag(store.read("songplays"))
    hidden = os.path.join(tmp_root, "hidden.json")
    os.replace(_log_files(logs)[1], hidden)
    jobs.run_backfill(spark, songs, logs, store, first, last)
    jobs.run_backfill(spark, songs, logs, store, first, last, force=True)
    jobs.run_daily(spark, songs, logs, store, dt.date(2018, 11, 2))
    assert {r[-1]: n for r, n in bag(store.read("songplays").select("load_date")).items()} == {first: 2, dt.date(2018, 11, 2): 2, last: 1}
    assert sum(facts.values()) == store.count("songplays")
    write_day(logs, dt.date(2018, 11, 2), [play(NOV1 + DAY_MS + 5, "1", 2)])
    jobs.run_backfill(spark, songs, logs, store, first, last)
    assert bag(store.read("songplays").groupBy("load_date").count()) == {(first, 2): 1, (dt.date(2018, 11, 2), 1): 1, (last, 1): 1}


def test_serving_load_rewrites_only_the_key_ranges_it_has_rows_for(spark, tmp_root):
    from cadence import schemas
    header = schemas.EVENT_CSV_COLUMNS

    def day(name: str, rows: list[dict]) -> None:
        os.makedirs(f"{tmp_root}/{name}", exist_ok=True)
        with open(f"{tmp_root}/{name}/{name}.csv", "w") as fh:
            fh.write("\n".join([",".join(header), *(",".join(str(r.get(c, "x")) for c in header) for r in rows)]) + "\n")

    def load(name: str) -> None:
        jobs.run_serving(spark, f"{tmp_root}/{name}", db, f"{tmp_root}/extract-{name}", f"{tmp_root}/{db}", jobs.serving_layout(10))

    def files(table: str) -> dict[str, set[str]]:
        found = {}
        for path in spark.table(f"{db}.{table}").inputFiles():
            found.setdefault(path.split("key_range=")[1].split("/")[0], set()).add(path)
        return found

    db = f"t_{uuid.uuid4().hex[:8]}"
    day("first", [{"sessionId": s, "itemInSession": 0, "userId": u, "length": 1} for s, u in ((1, 1), (2, 31), (15, 2), ("odd", 3))])
    day("second", [{"sessionId": s, "itemInSession": 0, "userId": 1, "length": 2} for s in (15, 27)])
    load("first")
    sessions, users = files("session_items"), files("user_session_items")
    load("second")
    assert files("session_items")["0"] == sessions["0"] and files("session_items")["1"] != sessions["1"]
    assert files("user_session_items")["3"] == users["3"] and files("user_session_items")["0"] != users["0"]
    assert {(r.sessionid, r.song_length) for r in spark.table(f"{db}.session_items").collect()} == {(1, 1), (2, 1), (15, 2), (27, 2), (None, 1)}
