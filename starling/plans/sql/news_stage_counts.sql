-- Rows of each table one news job run writes.
SELECT 'titles' AS table_name, count(*) AS rows FROM merged_titles
UNION ALL SELECT 'fact_ner', count(*) FROM title_mentions
UNION ALL SELECT table_name, rows FROM star_table_counts
