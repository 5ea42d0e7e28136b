SELECT r.seq, r.sensor_id, r.temperature, m.sensor_name, m.location, m.install_date
FROM readings r LEFT JOIN sensor_meta m ON r.sensor_id = m.sensor_id
