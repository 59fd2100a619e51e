-- Last arriving row per (user, session, item).
SELECT userid, sessionid, itemInSession, artist, song, firstName, lastName FROM (
  SELECT try_cast(userId AS INTEGER) AS userid, try_cast(sessionId AS INTEGER) AS sessionid,
         try_cast(itemInSession AS INTEGER) AS itemInSession, artist, song, firstName, lastName,
         row_number() OVER (
           PARTITION BY try_cast(userId AS INTEGER), try_cast(sessionId AS INTEGER),
                        try_cast(itemInSession AS INTEGER)
           ORDER BY source_file DESC, artist DESC, song DESC, firstName DESC,
                    lastName DESC) AS rn
  FROM activity_csv WHERE artist <> '')
WHERE rn = 1
