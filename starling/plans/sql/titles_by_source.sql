-- Rows each source contributes to the merged titles, and their total.
SELECT 'news' AS source, count(*) AS rows FROM complete_news WHERE year = 2016
UNION ALL SELECT 'social', count(*) FROM social_titles
UNION ALL SELECT 'total', (SELECT count(*) FROM complete_news WHERE year = 2016) + (SELECT count(*) FROM social_titles)
