SELECT seq, sensor_id,
  CASE WHEN sensor_id = 'sensor_1' THEN 'sensor_1' WHEN sensor_id = 'sensor_2' THEN 'sensor_2'
       WHEN starts_with(sensor_id, 'sensor_') THEN 'other' ELSE 'unknown' END AS route
FROM readings
