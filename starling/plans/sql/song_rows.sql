-- Distinct song attribute combinations of catalog rows with a song id.
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration
FROM staged_songs WHERE song_id IS NOT NULL
