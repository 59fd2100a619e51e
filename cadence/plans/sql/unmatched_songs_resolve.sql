-- Texts played that equal no catalogue entry, matched again once both sides are folded.
WITH p AS (
  SELECT song, artist, count(*) AS plays FROM activity_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM song_records WHERE title = song AND artist_name = artist)
  GROUP BY song, artist),
c AS (
  SELECT trim(nfc_normalize(lower(title)), ' ') AS t, trim(nfc_normalize(lower(artist_name)), ' ') AS a,
         song_id, artist_id
  FROM song_records
  QUALIFY row_number() OVER (PARTITION BY t, a ORDER BY song_id NULLS FIRST, artist_id NULLS FIRST) = 1)
SELECT song, artist, plays, song_id, artist_id
FROM p LEFT JOIN c ON t = trim(nfc_normalize(lower(song)), ' ') AND a = trim(nfc_normalize(lower(artist)), ' ')
