-- One row per kept mention: the title trimmed of spaces, its Gregorian date (null if impossible), the mention.
SELECT trim(title, ' ') AS title,
  TRY_CAST(lpad(CAST(year AS VARCHAR), 4, '0') || '-' || lpad(CAST(month AS VARCHAR), 2, '0') || '-' || lpad(CAST(day AS VARCHAR), 2, '0') AS DATE) AS date,
  e AS ner, year, month, day
FROM (SELECT title, year, month, day, unnest(entities) AS e FROM tagged_titles)
WHERE e.label NOT IN ('DATE', 'TIME', 'PERCENT', 'MONEY', 'QUANTITY', 'ORDINAL', 'CARDINAL')
