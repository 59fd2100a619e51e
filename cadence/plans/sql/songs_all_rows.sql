-- Every catalogue record in the five song columns, repeats kept.
SELECT song_id, title, artist_id, year, duration FROM song_records
