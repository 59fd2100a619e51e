-- Per daily log file: rows, distinct whole rows and repeats.
WITH c AS (SELECT *, count(*) AS n FROM activity_log GROUP BY ALL)
SELECT source_file AS file, sum(n) AS rows, count(*) AS distinct_rows,
       sum(n) - count(*) AS repeated
FROM c GROUP BY source_file
