-- Distinct user attribute combinations seen on song plays with a user.
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
FROM staged_events WHERE page = 'NextSong' AND userid IS NOT NULL
