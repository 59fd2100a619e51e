-- Per user: free-to-paid and paid-to-free changes between consecutive distinct plays.
WITH d AS (
  SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id, level, ts, sessionId, itemInSession
  FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
o AS (
  SELECT *,
         lag(level) OVER (PARTITION BY user_id
                          ORDER BY ts, sessionId, itemInSession, level NULLS FIRST) AS prev,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                                     level DESC NULLS LAST) AS from_end
  FROM d)
SELECT user_id,
       count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades,
       max(CASE WHEN from_end = 1 THEN level END) AS last_level
FROM o GROUP BY user_id
HAVING count(*) FILTER (WHERE prev = 'free' AND level = 'paid')
     + count(*) FILTER (WHERE prev = 'paid' AND level = 'free') > 0
