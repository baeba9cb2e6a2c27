-- Rows of each news star table.
SELECT 'fact_news' AS table_name, count(*) AS rows FROM mention_fact
UNION ALL SELECT 'dim_title', count(*) FROM title_dimension
UNION ALL SELECT 'dim_date', count(*) FROM date_dimension
UNION ALL SELECT 'dim_ner', count(*) FROM entity_dimension
