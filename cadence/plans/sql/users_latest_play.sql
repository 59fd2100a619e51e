-- Each user's attributes from their latest play.
SELECT user_id, first_name, last_name, gender, level
FROM (
  SELECT try_cast(userId AS INTEGER) AS user_id, firstName AS first_name,
         lastName AS last_name, gender, level,
         row_number() OVER (
           PARTITION BY try_cast(userId AS INTEGER)
           ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC NULLS LAST,
                    firstName DESC NULLS LAST, lastName DESC NULLS LAST,
                    gender DESC NULLS LAST) AS rn
  FROM activity_log
  WHERE page = 'NextSong' AND userId <> '')
WHERE rn = 1
