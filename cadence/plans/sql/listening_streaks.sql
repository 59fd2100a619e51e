-- Per logged-in user: the earliest longest run of consecutive UTC days with a play.
WITH d AS (
  SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id,
         CAST(make_timestamp(ts * 1000) AS DATE) AS day
  FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
r AS (
  SELECT user_id, day,
         day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run
  FROM d),
s AS (
  SELECT user_id, min(day) AS start, max(day) AS "end", count(*) AS length
  FROM r GROUP BY user_id, run),
b AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY length DESC, start) AS rn,
         sum(length) OVER (PARTITION BY user_id) AS active_days
  FROM s)
SELECT user_id, CAST(length AS INTEGER) AS longest_streak, start AS streak_start,
       "end" AS streak_end, CAST(active_days AS BIGINT) AS active_days
FROM b WHERE rn = 1
