-- Runs of equal attributes per user: the stored row first, then plays in event order.
WITH r AS (
  SELECT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level,
         0 AS src, CAST(NULL AS BIGINT) AS ts, CAST(NULL AS BIGINT) AS s, CAST(NULL AS BIGINT) AS i
  FROM known_users
  UNION ALL
  SELECT CAST(userId AS INTEGER), firstName, lastName, gender, level, 1, ts, sessionId, itemInSession
  FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
n AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY src, ts NULLS FIRST, s NULLS FIRST, i NULLS FIRST, level NULLS FIRST,
      first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST) AS rn
  FROM r),
v AS (
  SELECT b.* FROM n b LEFT JOIN n a ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.rn = b.rn - 1
  WHERE a.rn IS NULL OR a.first_name IS DISTINCT FROM b.first_name OR a.last_name IS DISTINCT FROM b.last_name
     OR a.gender IS DISTINCT FROM b.gender OR a.level IS DISTINCT FROM b.level)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, gender, level,
       make_timestamp(ts * 1000) AS valid_from, make_timestamp(lead(ts) OVER w * 1000) AS valid_to,
       lead(rn) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY user_id ORDER BY rn)
