-- Orphan references of the resolved and literal daily facts.
WITH r AS (
  SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time,
         try_cast(nullif(p.userId, '') AS INTEGER) AS user_id, p.level,
         s.song_id, s.artist_id, p.song, p.artist,
         CAST(p.sessionId AS INTEGER) AS session_id, p.location,
         p.userAgent AS user_agent, p.itemInSession AS item
  FROM activity_log p
  LEFT JOIN song_records s
    ON s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length
  WHERE p.page = 'NextSong'),
u AS (SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id
      FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
t AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time
      FROM activity_log WHERE page = 'NextSong'),
f AS (
  SELECT 'resolved' AS fact, song_id, artist_id, user_id, start_time FROM r
  UNION ALL
  SELECT 'literal', song, artist, user_id, start_time FROM r)
SELECT fact, 'song_id' AS ref,
       count(*) FILTER (WHERE song_id IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM song_records s WHERE s.song_id = f.song_id)) AS orphans
FROM f GROUP BY fact
UNION ALL
SELECT fact, 'artist_id', count(*) FILTER (WHERE artist_id IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM song_records s WHERE s.artist_id = f.artist_id))
FROM f GROUP BY fact
UNION ALL
SELECT fact, 'user_id', count(*) FILTER (WHERE user_id IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM u WHERE u.user_id = f.user_id))
FROM f GROUP BY fact
UNION ALL
SELECT fact, 'start_time', count(*) FILTER (WHERE start_time IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM t WHERE t.start_time = f.start_time))
FROM f GROUP BY fact
