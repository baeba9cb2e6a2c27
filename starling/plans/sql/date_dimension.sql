-- dim_date: distinct mention dates with their hashed ids.
SELECT DISTINCT date, md5('10:' || strftime(date, '%Y-%m-%d')) AS id FROM dated_mentions
