-- Calendar parts of every songplays start time: ISO week, Sunday = 0.
SELECT start_time,
  CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM songplay_rows WHERE start_time IS NOT NULL
