-- Titles (distinct cleaned title and day) naming both entities of a pair, the smaller entity first.
WITH units AS (SELECT DISTINCT clean_title, date, text, label FROM dated_mentions)
SELECT a.text AS text_a, a.label AS label_a, b.text AS text_b, b.label AS label_b, count(*) AS titles
FROM units a JOIN units b
  ON a.clean_title = b.clean_title AND a.date = b.date AND (a.text < b.text OR (a.text = b.text AND a.label < b.label))
GROUP BY a.text, a.label, b.text, b.label
