SELECT count(*) AS total, count(DISTINCT sensor_id) AS sensors, avg(temperature) AS avg_temp,
  max(temperature) AS max_temp, min(temperature) AS min_temp,
  count(*) FILTER (WHERE temperature > 30) AS high_count, count(*) FILTER (WHERE temperature < 20) AS low_count,
  100.0 * count(*) FILTER (WHERE temperature > 30) / count(*) AS high_pct FROM readings
