-- Mentions and distinct titles per day and cleaned entity.
SELECT date AS period, text, label, count(*) AS mentions, count(DISTINCT clean_title) AS titles
FROM dated_mentions GROUP BY date, text, label
