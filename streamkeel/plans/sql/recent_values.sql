SELECT seq, sensor_id, list(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS recent
FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL
