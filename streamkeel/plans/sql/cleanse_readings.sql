SELECT seq, sensor_id,
  CASE WHEN temperature BETWEEN -50 AND 100 THEN temperature END AS clean_temperature,
  CASE WHEN temperature < 0 THEN 'abnormal' WHEN temperature < 20 THEN 'low'
       WHEN temperature < 30 THEN 'normal' ELSE 'high' END AS quality
FROM readings WHERE temperature IS NOT NULL
