SELECT seq,
  CASE WHEN regexp_full_match(trim(substr(sensor_id, 8)), '[0-9]+')
       THEN TRY_CAST(trim(substr(sensor_id, 8)) AS INTEGER) END AS sensor_num,
  CASE WHEN length(sensor_id) > 0 THEN right(sensor_id, 1) END AS last_char,
  epoch_ms(CAST(floor(ts_ms / 1000) AS BIGINT) * 1000) AS event_time,
  CAST(CAST(CAST(CAST(temperature AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR) AS temp_text,
  CAST(trunc(temperature) AS INTEGER) AS temp_int
FROM readings
