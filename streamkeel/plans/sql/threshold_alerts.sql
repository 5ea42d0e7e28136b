SELECT seq, sensor_id, temperature,
  CASE WHEN temperature > 35 THEN 'critical_high' WHEN temperature < 15 THEN 'critical_low'
       WHEN temperature > 30 THEN 'warn_high' ELSE 'warn_low' END AS level
FROM readings WHERE temperature > 30 OR temperature < 18
ORDER BY temperature DESC, seq
