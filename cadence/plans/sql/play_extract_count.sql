-- Rows of the CSV exports that name an artist.
SELECT count(*) AS row_count FROM activity_csv WHERE artist <> ''
