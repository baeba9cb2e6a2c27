-- Plays, first and last start and whole-second span per (user, session).
SELECT userid, sessionid, count(*) AS plays, min(start_time) AS first_start, max(start_time) AS last_start,
  CAST(epoch(max(start_time)) - epoch(min(start_time)) AS BIGINT) AS span_seconds
FROM valid_plays WHERE sessionid IS NOT NULL GROUP BY userid, sessionid
