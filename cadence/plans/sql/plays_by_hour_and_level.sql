-- Plays and distinct logged-in listeners per UTC hour and level.
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM activity_log WHERE page = 'NextSong'
GROUP BY 1, 2
