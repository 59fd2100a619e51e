-- Null or repeated keys of the distinct-row users and artists dimensions.
WITH u AS (
  SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id, firstName, lastName, gender, level
  FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
a AS (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
  FROM song_records)
SELECT 'users' AS "table", CAST(user_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM u GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*)
FROM a GROUP BY artist_id HAVING artist_id IS NULL OR count(*) > 1
