SELECT seq, sensor_id, temperature,
  CASE WHEN temperature < 18 THEN 'critical' WHEN temperature < 20 OR temperature > 27 THEN 'error'
       WHEN temperature > 25 OR temperature < 21 THEN 'warning' ELSE 'info' END AS level
FROM readings WHERE temperature IS NOT NULL
