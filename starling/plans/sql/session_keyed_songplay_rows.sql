-- Songplays keyed by session id digits and start second, admitting plays with a time or a session.
SELECT
  md5(CAST(p.sessionid AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
  p.start_time, p.userid, p.level, s.song_id AS songid, s.artist_id AS artistid,
  p.sessionid, p.location, p.useragent AS user_agent
FROM (
  SELECT *, CASE WHEN ts IS NOT NULL THEN make_timestamp((ts // 1000) * 1000000) END AS start_time
  FROM staged_events
  WHERE page = 'NextSong' AND (ts IS NOT NULL OR sessionid IS NOT NULL)
) p
LEFT JOIN staged_songs s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
