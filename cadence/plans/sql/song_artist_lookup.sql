-- Songs (first per id) joined to artists (first per id) on artist_id.
WITH s AS (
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
    FROM song_records) WHERE rn = 1)
SELECT s.song_id, s.title, a.artist_name, s.duration, s.artist_id
FROM s JOIN a ON s.artist_id = a.artist_id
