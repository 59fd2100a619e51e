-- Distinct play-user rows of users absent from the stored users table.
SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM activity_log p
WHERE page = 'NextSong' AND userId <> ''
  AND NOT EXISTS (SELECT 1 FROM known_users k
                  WHERE k.user_id = try_cast(p.userId AS BIGINT))
