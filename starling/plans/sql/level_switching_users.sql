-- Users with both free and paid plays.
SELECT userid,
  count(*) FILTER (WHERE level = 'free') AS free_plays,
  count(*) FILTER (WHERE level = 'paid') AS paid_plays,
  min(start_time) FILTER (WHERE level = 'paid') AS first_paid,
  max(start_time) FILTER (WHERE level = 'free') AS last_free
FROM valid_plays GROUP BY userid
HAVING count(*) FILTER (WHERE level = 'free') > 0 AND count(*) FILTER (WHERE level = 'paid') > 0
