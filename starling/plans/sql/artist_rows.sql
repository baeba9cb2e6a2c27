-- Distinct artist attribute combinations of catalog rows with an artist id.
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
  artist_latitude AS lattitude, artist_longitude AS longitude
FROM staged_songs WHERE artist_id IS NOT NULL
