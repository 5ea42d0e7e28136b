SELECT seq, sensor_id,
  CASE WHEN sensor_id IN ('sensor_1', 'sensor_2') THEN 'east'
       WHEN sensor_id IN ('sensor_3', 'sensor_4') THEN 'west' ELSE 'south' END AS area
FROM readings
