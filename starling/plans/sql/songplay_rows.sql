-- The songplays fact: matched plays keyed by the MD5 of the start second.
SELECT
  md5(strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
  p.start_time, p.userid, p.level, s.song_id AS songid, s.artist_id AS artistid,
  p.sessionid, p.location, p.useragent AS user_agent
FROM valid_plays p
LEFT JOIN staged_songs s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
