-- Plays and distinct logged-in listeners per artist text and level.
SELECT artist, level, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM activity_log WHERE page = 'NextSong'
GROUP BY artist, level
