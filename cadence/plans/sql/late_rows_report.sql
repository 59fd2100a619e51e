-- Per daily log file: rows of earlier (late) and later (early) days than its date.
WITH d AS (
  SELECT source_file, ts, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
         CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date
  FROM activity_log)
SELECT source_file AS file, file_date, count(*) AS rows,
       count(*) FILTER (WHERE day < file_date) AS late_rows,
       count(*) FILTER (WHERE day > file_date) AS early_rows,
       make_timestamp(min(ts) * 1000) AS oldest
FROM d GROUP BY source_file, file_date
