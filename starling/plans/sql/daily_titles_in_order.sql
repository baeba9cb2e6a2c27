-- Daily title counts numbered in date order, the null date first.
SELECT row_number() OVER (ORDER BY date ASC NULLS FIRST) AS position, date, titles FROM titles_by_date
