-- Cohorts by week of first play, against every week up to the last one with a play.
WITH p AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
c AS (SELECT userId, min(week) AS cohort FROM p GROUP BY userId),
n AS (SELECT cohort, count(*) AS users FROM c GROUP BY cohort),
g AS (
  SELECT cohort, users, CAST(unnest(generate_series(cohort, (SELECT max(week) FROM p), INTERVAL 7 DAY)) AS DATE) AS week
  FROM n)
SELECT g.cohort AS cohort_week, CAST((g.week - g.cohort) // 7 AS INTEGER) AS weeks_since, g.users AS cohort_users,
       count(p.userId) AS active_users, count(p.userId) / g.users AS retention
FROM g LEFT JOIN (c JOIN p USING (userId)) ON c.cohort = g.cohort AND p.week = g.week
GROUP BY g.cohort, g.week, g.users
