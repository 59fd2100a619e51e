-- Last arriving row per (song, user).
SELECT song, userid, firstName, lastName FROM (
  SELECT song, try_cast(userId AS INTEGER) AS userid, firstName, lastName,
         row_number() OVER (
           PARTITION BY song, try_cast(userId AS INTEGER)
           ORDER BY source_file DESC, firstName DESC, lastName DESC) AS rn
  FROM activity_csv WHERE artist <> '')
WHERE rn = 1
