-- Distinct user attribute rows among plays of logged-in users.
SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM activity_log
WHERE page = 'NextSong' AND userId <> ''
