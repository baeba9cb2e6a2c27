-- Merged title rows per Gregorian date; impossible dates count under a null date.
SELECT
  TRY_CAST(lpad(CAST(year AS VARCHAR), 4, '0') || '-' || lpad(CAST(month AS VARCHAR), 2, '0') || '-' || lpad(CAST(day AS VARCHAR), 2, '0') AS DATE) AS date,
  count(*) AS titles
FROM merged_titles
GROUP BY 1
