-- Social rows kept for the 2016 titles: title and time present, UTC year 2016, more than ten comments.
SELECT
  title,
  CAST(year(make_timestamp(created_utc * 1000000)) AS INTEGER) AS year,
  CAST(month(make_timestamp(created_utc * 1000000)) AS INTEGER) AS month,
  CAST(day(make_timestamp(created_utc * 1000000)) AS INTEGER) AS day
FROM submissions
WHERE title IS NOT NULL AND created_utc IS NOT NULL AND num_comments > 10
  AND year(make_timestamp(created_utc * 1000000)) = 2016
