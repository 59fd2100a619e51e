-- One row per (session, user) over distinct whole lines.
SELECT sessionId AS session_id, userId AS user_id,
       make_timestamp(min(ts) * 1000) AS first_ts, make_timestamp(max(ts) * 1000) AS last_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       max(itemInSession) AS max_item
FROM (SELECT DISTINCT * FROM activity_log)
GROUP BY 1, 2
