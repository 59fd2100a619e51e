"""cadence: a dimensional ETL library for a music streaming service, built on Spark.

It turns raw song-catalogue records and listening-activity logs into query-ready
star-schema tables (songplays, users, songs, artists, time), keyed lookup tables
for serving, and quality reports — all with built-in DataFrame, Spark SQL and
Structured Streaming operations.

Sub-packages:

* ``cadence.functions`` — column expressions (epoch conversions, calendar parts).
* ``cadence.operators`` — generic DataFrame operators (dedupe, upsert, joins,
  dense ids, transitions, quality checks).
* ``cadence.sources`` — readers and writers (JSON, CSV, Parquet, JDBC, catalog tables).
* ``cadence.plans`` — the domain: star tables, serving tables, reports, batch jobs.
* ``cadence.streaming`` — file-stream loads.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
