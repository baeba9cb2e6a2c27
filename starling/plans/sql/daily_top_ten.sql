-- The ten most mentioned cleaned entities of each day.
SELECT period, rank, text, label, mentions FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY mentions DESC, text, label) AS INTEGER) AS rank
  FROM daily_entity_counts
) WHERE rank <= 10
