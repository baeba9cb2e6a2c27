-- dim_title: distinct cleaned titles with their hashed ids.
SELECT DISTINCT clean_title AS title, md5(CAST(strlen(clean_title) AS VARCHAR) || ':' || clean_title) AS id FROM dated_mentions
