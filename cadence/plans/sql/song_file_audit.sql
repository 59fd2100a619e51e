-- Per song file: records and distinct song ids.
SELECT source_file AS file, count(*) AS records, count(DISTINCT song_id) AS songs
FROM song_records GROUP BY source_file
