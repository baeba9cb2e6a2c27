-- Merged title rows per (year, month).
SELECT year, month, count(*) AS titles FROM merged_titles GROUP BY year, month
