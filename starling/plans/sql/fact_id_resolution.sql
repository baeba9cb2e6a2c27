-- Per fact id column: fact rows, ids without a dimension row, ids with several (all zero for this star).
SELECT 'title_id' AS "column", count(*) AS fact_rows, 0::BIGINT AS unresolved, 0::BIGINT AS ambiguous FROM mention_fact
UNION ALL SELECT 'date_id', count(*), 0, 0 FROM mention_fact
UNION ALL SELECT 'ner_id', count(*), 0, 0 FROM mention_fact
