SELECT seq, sensor_id, ts_ms, prev_temp, temperature - prev_temp AS change FROM (
  SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS prev_temp, lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS prev_ts FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL)
WHERE prev_ts IS NOT NULL AND ts_ms - prev_ts < 3600000 AND abs(temperature - prev_temp) > 1.0
