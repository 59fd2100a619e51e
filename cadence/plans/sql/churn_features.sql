-- Two weeks before each snapshot; users who cancelled earlier are left out.
WITH s AS (SELECT unnest([DATE '2026-12-27', DATE '2027-01-10']) AS snapshot),
e AS (SELECT DISTINCT * EXCLUDE (source_file), make_timestamp(ts * 1000) AS t FROM activity_log WHERE userId <> ''),
c AS (SELECT userId, t FROM e WHERE page = 'Cancellation Confirmation')
SELECT snapshot, CAST(userId AS INTEGER) AS user_id,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Roll Advert') AS adverts,
       count(DISTINCT sessionId) AS sessions, count(DISTINCT CAST(t AS DATE)) AS active_days,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share,
       CASE WHEN snapshot < DATE '2027-01-10' THEN EXISTS (
         SELECT 1 FROM c WHERE c.userId = e.userId AND c.t >= snapshot AND c.t < snapshot + INTERVAL 14 DAY) END AS cancelled
FROM e JOIN s ON t < snapshot AND t >= snapshot - INTERVAL 14 DAY
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.userId = e.userId AND c.t < snapshot)
GROUP BY snapshot, userId
