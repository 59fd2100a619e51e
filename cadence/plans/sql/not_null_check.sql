-- Nulls per column of the three-key daily fact (its ids are never null).
WITH r AS (
  SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time,
         try_cast(nullif(p.userId, '') AS INTEGER) AS user_id, p.level,
         s.song_id, s.artist_id, p.song, p.artist,
         CAST(p.sessionId AS INTEGER) AS session_id, p.location,
         p.userAgent AS user_agent, p.itemInSession AS item
  FROM activity_log p
  LEFT JOIN song_records s
    ON s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length
  WHERE p.page = 'NextSong')
SELECT * FROM (VALUES ('songplay_id', 0)) v("column", nulls)
UNION ALL SELECT 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM r
UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM r
UNION ALL SELECT 'level', count(*) FILTER (WHERE level IS NULL) FROM r
UNION ALL SELECT 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM r
UNION ALL SELECT 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM r
UNION ALL SELECT 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM r
UNION ALL SELECT 'location', count(*) FILTER (WHERE location IS NULL) FROM r
UNION ALL SELECT 'user_agent', count(*) FILTER (WHERE user_agent IS NULL) FROM r
