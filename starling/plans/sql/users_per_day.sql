-- Distinct playing users and plays per UTC date.
SELECT CAST(start_time AS DATE) AS date, count(DISTINCT userid) AS users, count(*) AS plays
FROM valid_plays GROUP BY 1
