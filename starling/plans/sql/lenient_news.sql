-- News rows with year, month and day parsed leniently: white space trimmed, decimals truncated toward zero, junk null.
SELECT
  article_id,
  CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS year,
  CASE WHEN regexp_full_match(regexp_replace(month, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(month, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS month,
  CASE WHEN regexp_full_match(regexp_replace(day, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(day, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS day,
  title
FROM news_articles
