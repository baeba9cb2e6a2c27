-- Play-log lines that are JSON objects, staged into the 18 typed columns; keys match ignoring case,
-- numbers may be quoted, and whole-number columns round halves away from zero.
SELECT
  json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'artist')[1] || '"') AS artist,
  json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'auth')[1] || '"') AS auth,
  json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'firstname')[1] || '"') AS firstname,
  json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'gender')[1] || '"') AS gender,
  CASE WHEN regexp_full_match(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'iteminsession')[1] || '"'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'iteminsession')[1] || '"'), '^\s+|\s+$', '', 'g') AS DECIMAL(38,12))) AS INTEGER) END AS iteminsession,
  json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'lastname')[1] || '"') AS lastname,
  CASE WHEN regexp_full_match(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'length')[1] || '"'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'length')[1] || '"'), '^\s+|\s+$', '', 'g') AS DECIMAL(38,12))) AS DECIMAL(18,0)) END AS length,
  json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'level')[1] || '"') AS level,
  json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'location')[1] || '"') AS location,
  json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'method')[1] || '"') AS method,
  json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'page')[1] || '"') AS page,
  CASE WHEN regexp_full_match(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'registration')[1] || '"'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'registration')[1] || '"'), '^\s+|\s+$', '', 'g') AS DECIMAL(38,12))) AS DECIMAL(18,0)) END AS registration,
  CASE WHEN regexp_full_match(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'sessionid')[1] || '"'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'sessionid')[1] || '"'), '^\s+|\s+$', '', 'g') AS DECIMAL(38,12))) AS INTEGER) END AS sessionid,
  json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'song')[1] || '"') AS song,
  CASE WHEN regexp_full_match(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'status')[1] || '"'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'status')[1] || '"'), '^\s+|\s+$', '', 'g') AS DECIMAL(38,12))) AS INTEGER) END AS status,
  CASE WHEN regexp_full_match(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'ts')[1] || '"'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'ts')[1] || '"'), '^\s+|\s+$', '', 'g') AS DECIMAL(38,12))) AS BIGINT) END AS ts,
  json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'useragent')[1] || '"') AS useragent,
  CASE WHEN regexp_full_match(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'userid')[1] || '"'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'userid')[1] || '"'), '^\s+|\s+$', '', 'g') AS DECIMAL(38,12))) AS INTEGER) END AS userid
FROM play_log
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
