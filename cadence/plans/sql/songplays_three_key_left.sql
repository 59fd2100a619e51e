-- Every play left-matched on title, artist and exact duration; whole seconds; ids from 0.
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
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, session_id NULLS FIRST,
                                        item NULLS FIRST, user_id NULLS FIRST,
                                        song_id NULLS FIRST, level NULLS FIRST,
                                        artist_id NULLS FIRST, location NULLS FIRST,
                                        user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM r
