-- Rows, null keys, repeated keys and orphan references of the warehouse star tables.
WITH p AS (
  SELECT make_timestamp(a.ts * 1000) AS start_time,
         try_cast(nullif(a.userId, '') AS INTEGER) AS user_id, s.song_id, s.artist_id
  FROM activity_log a
  JOIN song_records s ON s.title = a.song AND s.artist_name = a.artist
  WHERE a.page = 'NextSong'),
u AS (SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id, firstName, lastName, gender, level
      FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
a AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_records),
t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time
      FROM activity_log WHERE page = 'NextSong'),
stats AS (
  SELECT 'users' AS "table", count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_keys,
         (SELECT count(*) FROM (SELECT user_id FROM u WHERE user_id IS NOT NULL
                                GROUP BY user_id HAVING count(*) > 1)) AS repeated_keys
  FROM u
  UNION ALL
  SELECT 'songs', count(*), count(*) FILTER (WHERE song_id IS NULL),
         (SELECT count(*) FROM (SELECT song_id FROM song_records WHERE song_id IS NOT NULL
                                GROUP BY song_id HAVING count(*) > 1))
  FROM song_records
  UNION ALL
  SELECT 'artists', count(*), count(*) FILTER (WHERE artist_id IS NULL),
         (SELECT count(*) FROM (SELECT artist_id FROM a WHERE artist_id IS NOT NULL
                                GROUP BY artist_id HAVING count(*) > 1))
  FROM a
  UNION ALL
  SELECT 'time', count(*), 0, 0 FROM t)
SELECT "table", rows, null_keys, repeated_keys, 0 AS orphans FROM stats
UNION ALL
SELECT 'songplays', count(*), 0, 0,
       count(*) FILTER (WHERE
         (user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM u WHERE u.user_id = p.user_id))
      OR (song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM song_records s WHERE s.song_id = p.song_id))
      OR (artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a WHERE a.artist_id = p.artist_id))
      OR (start_time IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t WHERE t.start_time = p.start_time)))
FROM p
