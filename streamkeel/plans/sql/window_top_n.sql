SELECT epoch_ms(ws + 60000) AS window_end, CAST(rank AS INTEGER) AS rank, sensor_id, avg_temp FROM (
  SELECT ws, sensor_id, avg_temp, row_number() OVER (PARTITION BY ws ORDER BY avg_temp DESC, sensor_id) AS rank FROM (
    SELECT ts_ms - (ts_ms % 60000) AS ws, sensor_id, avg(temperature) AS avg_temp
    FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL GROUP BY ALL)) WHERE rank <= 3
