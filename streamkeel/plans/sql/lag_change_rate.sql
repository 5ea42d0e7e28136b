SELECT seq, sensor_id, temperature, prev_temp, temperature - prev_temp AS diff,
  CASE WHEN prev_temp IS NULL THEN 0.0 WHEN prev_temp = 0 THEN NULL
       ELSE 100.0 * (temperature - prev_temp) / prev_temp END AS pct_change FROM (
  SELECT seq, sensor_id, temperature, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS prev_temp FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL)
