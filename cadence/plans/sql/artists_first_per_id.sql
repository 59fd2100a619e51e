-- One row per artist id from the first record naming it (nulls sort first).
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY artist_id
    ORDER BY source_file NULLS FIRST, artist_name NULLS FIRST, artist_location NULLS FIRST,
             artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
  FROM song_records)
WHERE rn = 1
