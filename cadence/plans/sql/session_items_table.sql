-- Last arriving row per (session, item): file order, then text order inside a file.
SELECT sessionid, itemInSession, artist, song, song_length FROM (
  SELECT try_cast(sessionId AS INTEGER) AS sessionid,
         try_cast(itemInSession AS INTEGER) AS itemInSession, artist, song,
         try_cast(length AS FLOAT) AS song_length,
         row_number() OVER (
           PARTITION BY try_cast(sessionId AS INTEGER), try_cast(itemInSession AS INTEGER)
           ORDER BY source_file DESC, userId DESC, artist DESC, song DESC, length DESC) AS rn
  FROM activity_csv WHERE artist <> '')
WHERE rn = 1
