SELECT seq, sensor_id, temperature, factor, temperature * factor AS calibrated FROM (
  SELECT seq, sensor_id, temperature,
    CASE WHEN temperature < 20 THEN 1.02 WHEN temperature > 25 THEN 0.98 ELSE 1.0 END::DOUBLE AS factor
  FROM readings WHERE temperature IS NOT NULL)
