SELECT seq, sensor_id, temperature,
  CASE WHEN temperature < 20 THEN 'low' WHEN temperature > 25 THEN 'high' ELSE 'main' END AS route
FROM readings WHERE temperature IS NOT NULL
