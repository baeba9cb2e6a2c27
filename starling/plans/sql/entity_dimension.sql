-- dim_ner: distinct raw (text, label) with the hashed id and the cleaned text.
SELECT DISTINCT md5(CAST(strlen(raw_text) AS VARCHAR) || ':' || raw_text || CAST(strlen(label) AS VARCHAR) || ':' || label) AS id,
  text, label
FROM dated_mentions
