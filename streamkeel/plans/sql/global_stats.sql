SELECT count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors, avg(temperature) AS avg_temp,
  max(temperature) AS max_temp, min(temperature) AS min_temp, sum(temperature) AS sum_temp,
  stddev_pop(temperature) AS stddev_pop_temp FROM readings
