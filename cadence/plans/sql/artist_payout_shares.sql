-- Each paying listener counts as 1 per month, split over their plays; artists by the first matching song.
WITH s AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (
    PARTITION BY song_id ORDER BY source_file NULLS FIRST, title NULLS FIRST, artist_id NULLS FIRST,
                                  year NULLS FIRST, duration NULLS FIRST) = 1),
a AS (
  SELECT artist_id, artist_name FROM song_records
  QUALIFY row_number() OVER (
    PARTITION BY artist_id ORDER BY source_file NULLS FIRST, artist_name NULLS FIRST, artist_location NULLS FIRST,
                                    artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) = 1),
m AS (
  SELECT s.title, a.artist_name, s.duration, s.artist_id FROM s JOIN a ON s.artist_id = a.artist_id
  QUALIFY row_number() OVER (PARTITION BY s.title, a.artist_name, s.duration ORDER BY s.song_id) = 1),
p AS (
  SELECT DISTINCT * EXCLUDE (source_file), make_timestamp(ts * 1000) AS t FROM activity_log
  WHERE page = 'NextSong' AND level = 'paid' AND userId <> ''),
w AS (
  SELECT year(t) AS year, month(t) AS month, userId, m.artist_id,
         1.0::DOUBLE / count(*) OVER (PARTITION BY year(t), month(t), userId) AS part
  FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, artist_id,
       count(DISTINCT userId) AS listeners, count(*) AS plays, sum(part) AS share
FROM w GROUP BY ALL
