-- Merged title rows per day of month, pooled over all months.
SELECT day, count(*) AS titles FROM merged_titles GROUP BY day
