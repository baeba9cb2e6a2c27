-- Staged song plays with a positive time and a user, with the start time in whole seconds.
SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time
FROM staged_events
WHERE page = 'NextSong' AND ts IS NOT NULL AND ts > 0 AND userid IS NOT NULL
