SELECT seq, sensor_id, ts_ms, temperature FROM readings WHERE temperature > 22.0
