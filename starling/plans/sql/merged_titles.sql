-- The 2016 titles of both sources as a bag: complete news rows of 2016 and kept social rows.
SELECT title, year, month, day FROM complete_news WHERE year = 2016
UNION ALL
SELECT title, year, month, day FROM social_titles
