-- Stored users keep names and gender and take the level of their last play;
-- new users take names and gender from their first play and level from their last.
WITH p AS (
  SELECT try_cast(userId AS INTEGER) AS user_id, firstName, lastName, gender, level,
         ts, sessionId, itemInSession
  FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id
      ORDER BY ts, sessionId, itemInSession, level NULLS FIRST, firstName NULLS FIRST,
               lastName NULLS FIRST, gender NULLS FIRST) AS rn
    FROM p) WHERE rn = 1),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id
      ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC NULLS LAST,
               firstName DESC NULLS LAST, lastName DESC NULLS LAST,
               gender DESC NULLS LAST) AS rn
    FROM p) WHERE rn = 1),
k AS (SELECT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level
      FROM known_users)
SELECT coalesce(k.user_id, f.user_id) AS user_id,
       CASE WHEN k.user_id IS NOT NULL THEN k.first_name ELSE f.firstName END AS first_name,
       CASE WHEN k.user_id IS NOT NULL THEN k.last_name ELSE f.lastName END AS last_name,
       CASE WHEN k.user_id IS NOT NULL THEN k.gender ELSE f.gender END AS gender,
       CASE WHEN l.user_id IS NOT NULL THEN l.level ELSE k.level END AS level
FROM k FULL OUTER JOIN f ON k.user_id = f.user_id
LEFT JOIN l ON l.user_id = coalesce(k.user_id, f.user_id)
