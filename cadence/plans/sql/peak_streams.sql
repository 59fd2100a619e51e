-- Plays running at each start and each midnight, counted one by one.
WITH p AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM activity_log
  WHERE page = 'NextSong' AND isfinite(length) AND length >= 1),
r AS (SELECT ts AS a, ts + CAST(floor(length) AS BIGINT) * 1000 AS b FROM p),
m AS (
  SELECT a AS t FROM r
  UNION
  SELECT unnest(generate_series((a // 86400000 + 1) * 86400000, b - 1, 86400000)) FROM r),
k AS (
  SELECT t, (SELECT count(*) FROM r WHERE a <= t) - (SELECT count(*) FROM r WHERE b <= t) AS n FROM m)
SELECT CAST(make_timestamp(t * 1000) AS DATE) AS day, n AS peak_streams, make_timestamp(t * 1000) AS peak_at
FROM k
QUALIFY row_number() OVER (PARTITION BY t // 86400000 ORDER BY n DESC, t) = 1
