-- One row per play with the smallest matching song of the lookup; ids from 1 in event order.
WITH lk AS (
  SELECT s.song_id, s.title, a.artist_name, s.duration, s.artist_id
  FROM (SELECT * FROM (
          SELECT *, row_number() OVER (
            PARTITION BY song_id
            ORDER BY source_file NULLS FIRST, title NULLS FIRST, artist_id NULLS FIRST,
                     year NULLS FIRST, duration NULLS FIRST) AS rn
          FROM song_records) WHERE rn = 1) s
  JOIN (SELECT * FROM (
          SELECT *, row_number() OVER (
            PARTITION BY artist_id
            ORDER BY source_file NULLS FIRST, artist_name NULLS FIRST, artist_location NULLS FIRST,
                     artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
          FROM song_records) WHERE rn = 1) a
  ON s.artist_id = a.artist_id),
m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY title, artist_name, duration ORDER BY song_id) AS rn
    FROM lk) WHERE rn = 1),
fm AS (
  SELECT p.ts, p.sessionId, p.itemInSession, p.userId,
         make_timestamp(p.ts * 1000) AS start_time,
         try_cast(nullif(p.userId, '') AS INTEGER) AS user_id, p.level,
         m.song_id, m.artist_id, CAST(p.sessionId AS INTEGER) AS session_id, p.location,
         p.userAgent AS user_agent
  FROM activity_log p
  LEFT JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
  WHERE p.page = 'NextSong')
SELECT CAST(row_number() OVER (ORDER BY ts, sessionId, itemInSession, userId,
                                   level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
                                   location NULLS FIRST, user_agent NULLS FIRST) AS BIGINT)
         AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM fm
