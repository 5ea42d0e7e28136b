SELECT sensor_id, row_number, seq, max_temp FROM (
  SELECT sensor_id, seq, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS row_number,
    max(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS max_temp
  FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL) WHERE row_number % 5 = 0
