-- Leniently parsed news rows with none of year, month, day and title null.
SELECT * FROM lenient_news
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND title IS NOT NULL
