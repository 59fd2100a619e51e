-- One row per song id from its first record: smallest file, then smallest values.
SELECT song_id, title, artist_id, year, duration
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY song_id
    ORDER BY source_file NULLS FIRST, title NULLS FIRST, artist_id NULLS FIRST,
             year NULLS FIRST, duration NULLS FIRST) AS rn
  FROM song_records)
WHERE rn = 1
