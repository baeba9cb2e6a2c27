-- The ten most mentioned cleaned entities of each month, ties by text then label.
SELECT month, rank, text, label, mentions, titles FROM (
  SELECT month, text, label, mentions, titles,
    CAST(row_number() OVER (PARTITION BY month ORDER BY mentions DESC, text, label) AS INTEGER) AS rank
  FROM (SELECT date_trunc('month', date)::DATE AS month, text, label, count(*) AS mentions, count(DISTINCT clean_title) AS titles
        FROM dated_mentions GROUP BY 1, 2, 3)
) WHERE rank <= 10
