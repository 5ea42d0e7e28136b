SELECT r.seq, r.sensor_id, r.temperature, m.workshop, m.area
FROM readings r JOIN sensor_meta m ON r.sensor_id = m.sensor_id
