-- Merged titles of at least 20 code points after trimming spaces that name Valdoria or Orvik.
SELECT title, year, month, day FROM merged_titles
WHERE length(trim(title, ' ')) >= 20
  AND (contains(trim(title, ' '), 'Valdoria') OR contains(trim(title, ' '), 'Orvik'))
