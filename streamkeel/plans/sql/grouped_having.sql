SELECT sensor_id, avg(temperature) AS avg_temp FROM readings GROUP BY sensor_id HAVING avg(temperature) > 25
