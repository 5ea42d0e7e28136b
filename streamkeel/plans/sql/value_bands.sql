SELECT seq, sensor_id, temperature,
  CASE WHEN temperature < 20 THEN 'low' WHEN temperature < 30 THEN 'normal' ELSE 'high' END AS band
FROM readings
