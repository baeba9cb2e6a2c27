-- First and last day, active days and total mentions per cleaned entity.
SELECT text, label, min(period) AS first_date, max(period) AS last_date, count(*) AS active_days, sum(mentions)::BIGINT AS mentions
FROM daily_entity_counts GROUP BY text, label
