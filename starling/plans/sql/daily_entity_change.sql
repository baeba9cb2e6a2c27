-- Each entity-day with the mentions of the calendar day before (0 when absent) and the change.
SELECT c.text, c.label, c.period, c.mentions, coalesce(p.mentions, 0) AS previous, c.mentions - coalesce(p.mentions, 0) AS change
FROM daily_entity_counts c
LEFT JOIN daily_entity_counts p ON p.text = c.text AND p.label = c.label AND p.period = c.period - 1
