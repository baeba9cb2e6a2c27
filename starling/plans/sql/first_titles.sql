-- The first 2000 merged titles ordered by title, year, month, day, nulls first, strings by code point.
SELECT title, year, month, day FROM merged_titles
ORDER BY title ASC NULLS FIRST, year ASC NULLS FIRST, month ASC NULLS FIRST, day ASC NULLS FIRST
LIMIT 2000
