SELECT sensor_id, avg(temperature) AS avg_temp, max(temperature) AS max_temp, min(temperature) AS min_temp,
  count(*) AS n_rows, count(temperature) AS n_values
FROM readings GROUP BY sensor_id
