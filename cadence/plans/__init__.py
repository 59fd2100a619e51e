"""The music-service domain built from the generic operators.

* :mod:`cadence.plans.star`     — the five star tables under the four load profiles.
* :mod:`cadence.plans.serving`  — the play extract, keyed lookup tables and lookups.
* :mod:`cadence.plans.reports`  — listening reports and load audits.
* :mod:`cadence.plans.quality`  — one quality report over a set of star tables.
* :mod:`cadence.plans.jobs`     — end-to-end batch loads from raw files.
* :mod:`cadence.plans.exports`  — round trips through Parquet, CSV, JDBC and bucketed tables.
* :mod:`cadence.plans.queries`  — named queries over a folder of Parquet inputs.
* :mod:`cadence.plans.reference_sql` — SQL statements of the fully determined queries.
"""
