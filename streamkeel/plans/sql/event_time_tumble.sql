SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, avg_temp, max_temp, min_temp, n_rows FROM (
  SELECT sensor_id, ts_ms - (ts_ms % 60000) AS ws, count(*) AS n_rows, avg(temperature) AS avg_temp,
    max(temperature) AS max_temp, min(temperature) AS min_temp
  FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL GROUP BY ALL)
