-- Per month of play, the songs of the catalogue that a play was matched with, and their share.
WITH songs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY song_id
      ORDER BY source_file NULLS FIRST, title NULLS FIRST, artist_id NULLS FIRST,
               year NULLS FIRST, duration NULLS FIRST) AS rn
    FROM song_records) WHERE rn = 1),
artists AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY artist_id
      ORDER BY source_file NULLS FIRST, artist_name NULLS FIRST, artist_location NULLS FIRST,
               artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
    FROM song_records) WHERE rn = 1),
lookup AS (
  SELECT s.title, a.artist_name, s.duration, min(s.song_id) AS song_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY ALL),
months AS (
  SELECT make_timestamp(p.ts * 1000) AS start_time, l.song_id
  FROM activity_log p
  LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
  WHERE p.page = 'NextSong')
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       count(DISTINCT song_id) AS songs_played, (SELECT count(*) FROM songs) AS catalogue_songs,
       count(DISTINCT song_id) / (SELECT count(*) FROM songs) AS share
FROM months GROUP BY 1, 2
