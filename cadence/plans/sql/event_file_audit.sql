-- Per log file: lines and plays.
SELECT source_file AS file, count(*) AS rows, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM activity_log GROUP BY source_file
