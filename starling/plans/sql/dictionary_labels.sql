-- One label per dictionary text: the smallest by code point.
SELECT text, min(label) AS label FROM gazetteer WHERE text IS NOT NULL AND label IS NOT NULL GROUP BY text
