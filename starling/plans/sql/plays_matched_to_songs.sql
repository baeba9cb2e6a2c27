-- Valid plays paired with every catalog row of equal title, artist and whole-second duration.
SELECT p.ts, p.userid, p.song, p.artist, p.length, s.song_id, s.artist_id
FROM valid_plays p
LEFT JOIN staged_songs s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
