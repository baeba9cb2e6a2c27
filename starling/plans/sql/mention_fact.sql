-- fact_news: the hashed title, date and entity ids of each dated mention.
SELECT md5(CAST(strlen(clean_title) AS VARCHAR) || ':' || clean_title) AS title_id,
  md5('10:' || strftime(date, '%Y-%m-%d')) AS date_id,
  md5(CAST(strlen(raw_text) AS VARCHAR) || ':' || raw_text || CAST(strlen(label) AS VARCHAR) || ':' || label) AS ner_id
FROM dated_mentions
