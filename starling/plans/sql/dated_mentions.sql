-- Mentions with a valid date, with the cleaned title and cleaned entity text beside the raw ones.
SELECT regexp_replace(title, '/[^\x20-\x5Fa-z]+/', '', 'g') AS clean_title, date,
  ner.text AS raw_text, regexp_replace(ner.text, '[^\x20-\x5Fa-z]+', '', 'g') AS text, ner.label AS label
FROM title_mentions WHERE date IS NOT NULL
