-- Mentions per month and label, and their share of the month.
SELECT month, label, mentions, mentions / sum(mentions) OVER (PARTITION BY month) AS share
FROM (SELECT date_trunc('month', date)::DATE AS month, label, count(*) AS mentions FROM dated_mentions GROUP BY 1, 2)
