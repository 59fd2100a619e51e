-- Output rows and matched plays of the four song-matching rules.
WITH p AS (SELECT * FROM activity_log WHERE page = 'NextSong'),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY song_id
      ORDER BY source_file NULLS FIRST, title NULLS FIRST, artist_id NULLS FIRST,
               year NULLS FIRST, duration NULLS FIRST) AS rn
    FROM song_records) WHERE rn = 1),
a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY artist_id
      ORDER BY source_file NULLS FIRST, artist_name NULLS FIRST, artist_location NULLS FIRST,
               artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
    FROM song_records) WHERE rn = 1),
lk AS (SELECT s.title, a.artist_name, s.duration FROM s JOIN a ON s.artist_id = a.artist_id),
total AS (SELECT count(*) AS plays FROM p)
SELECT 'title' AS rule,
       (SELECT count(*) FROM p JOIN song_records r ON r.title = p.song) AS output_rows,
       (SELECT count(*) FROM p WHERE EXISTS (SELECT 1 FROM song_records r WHERE r.title = p.song))
         AS matched_plays,
       (SELECT plays FROM total) AS plays
UNION ALL
SELECT 'title_artist',
       (SELECT count(*) FROM p JOIN song_records r ON r.title = p.song AND r.artist_name = p.artist),
       (SELECT count(*) FROM p WHERE EXISTS (
          SELECT 1 FROM song_records r WHERE r.title = p.song AND r.artist_name = p.artist)),
       (SELECT plays FROM total)
UNION ALL
SELECT 'three_key',
       (SELECT count(*) FROM p LEFT JOIN song_records r
          ON r.title = p.song AND r.artist_name = p.artist AND r.duration = p.length),
       (SELECT count(*) FROM p WHERE EXISTS (
          SELECT 1 FROM song_records r
          WHERE r.title = p.song AND r.artist_name = p.artist AND r.duration = p.length)),
       (SELECT plays FROM total)
UNION ALL
SELECT 'first_match',
       (SELECT plays FROM total),
       (SELECT count(*) FROM p WHERE EXISTS (
          SELECT 1 FROM lk WHERE lk.title = p.song AND lk.artist_name = p.artist
                              AND lk.duration = p.length)),
       (SELECT plays FROM total)
