-- Plays joined to every catalogue record with the same title; ids are free (numbered here).
SELECT row_number() OVER () AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time,
       try_cast(nullif(p.userId, '') AS INTEGER) AS user_id, p.level,
       s.song_id, s.artist_id, CAST(p.sessionId AS INTEGER) AS session_id, p.location,
       p.userAgent AS user_agent,
       CAST(year(make_timestamp(p.ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(p.ts * 1000)) AS INTEGER) AS month
FROM activity_log p JOIN song_records s ON s.title = p.song
WHERE p.page = 'NextSong'
