-- Plays and distinct logged-in listeners per UTC day of the event time.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users
FROM activity_log WHERE page = 'NextSong'
GROUP BY 1
