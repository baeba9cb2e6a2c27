-- Play ids held by two or more songplays rows.
SELECT playid, min(start_time) AS start_time, count(*) AS rows, count(DISTINCT userid) AS users
FROM songplay_rows GROUP BY playid HAVING count(*) >= 2
