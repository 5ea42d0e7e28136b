SELECT seq, sensor_id, ts_ms, temperature FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL AND temperature BETWEEN -50 AND 100
