-- Rows before and after the incomplete-row drop per source and parsing stage.
SELECT 'news' AS source, 'raw' AS stage, count(*) AS rows,
  count(*) FILTER (WHERE n.year IS NOT NULL AND n.month IS NOT NULL AND n.day IS NOT NULL AND n.title IS NOT NULL) AS complete_rows
FROM news_articles n
UNION ALL
SELECT 'news', 'cast', count(*),
  count(*) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND title IS NOT NULL)
FROM lenient_news
UNION ALL
SELECT 'social', 'cast', count(*), count(*) FILTER (WHERE created_utc IS NOT NULL AND title IS NOT NULL)
FROM submissions
