-- The first 100 songplays rows ordered by every column, nulls first.
SELECT * FROM songplay_rows
ORDER BY playid NULLS FIRST, start_time NULLS FIRST, userid NULLS FIRST, level NULLS FIRST, songid NULLS FIRST,
  artistid NULLS FIRST, sessionid NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST
LIMIT 100
