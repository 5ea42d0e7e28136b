SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 15000) AS window_end, max(temperature) AS max_temp FROM (
  SELECT sensor_id, temperature, ts_ms - (ts_ms % 5000) - k * 5000 AS ws
  FROM readings, range(0, 3) t(k) WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL) GROUP BY ALL
