SELECT r.seq, r.sensor_id, r.temperature, coalesce(m.sensor_name, 'unknown sensor') AS sensor_name
FROM readings r LEFT JOIN sensor_meta m ON r.sensor_id = m.sensor_id
