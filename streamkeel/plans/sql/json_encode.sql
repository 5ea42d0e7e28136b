SELECT seq, encode(CAST(json_object('sensorId', sensor_id, 'timestamp', ts_ms, 'temperature', temperature) AS VARCHAR)) AS payload
FROM readings
