-- Values longer than the fixed widths after trailing spaces are removed.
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
u AS (SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id, firstName, lastName, gender, level
      FROM activity_log WHERE page = 'NextSong' AND userId <> '')
SELECT 'users' AS "table", 'gender' AS "column", 1 AS max_length,
       count(*) FILTER (WHERE length(rtrim(gender, ' ')) > 1) AS violations FROM u
UNION ALL SELECT 'users', 'level', 4, count(*) FILTER (WHERE length(rtrim(level, ' ')) > 4) FROM u
UNION ALL SELECT 'songplays', 'level', 4, count(*) FILTER (WHERE length(rtrim(level, ' ')) > 4) FROM r
