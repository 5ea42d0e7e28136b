SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, count(*) AS n_rows, avg(temperature) AS avg_temp
FROM (SELECT *, ts_ms - (ts_ms % 5000) AS ws FROM readings
      WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL)
GROUP BY sensor_id, ws
