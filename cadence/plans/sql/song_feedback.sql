-- Feedback counts for the last play with a smaller item number in its session.
WITH e AS (SELECT DISTINCT * FROM activity_log WHERE userId <> ''),
p AS (SELECT * FROM e WHERE page = 'NextSong'),
f AS (
  SELECT row_number() OVER () AS id, page, sessionId, userId, itemInSession
  FROM e WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
a AS (
  SELECT f.page, p.song, p.artist
  FROM f JOIN p ON p.sessionId IS NOT DISTINCT FROM f.sessionId AND p.userId = f.userId
                AND p.itemInSession < f.itemInSession
  QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY p.itemInSession DESC, p.ts DESC NULLS LAST,
                                      p.song DESC NULLS LAST, p.artist DESC NULLS LAST) = 1),
u AS (SELECT page, song, artist FROM p UNION ALL SELECT page, song, artist FROM a)
SELECT song, artist, count(*) FILTER (page = 'NextSong') AS plays,
       count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM u GROUP BY song, artist
