-- Valid plays per UTC hour and level.
SELECT CAST(hour(start_time) AS INTEGER) AS hour, level, count(*) AS plays FROM valid_plays GROUP BY 1, 2
