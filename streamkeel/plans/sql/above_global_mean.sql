SELECT seq, sensor_id, temperature FROM readings
WHERE temperature > (SELECT avg(temperature) FROM readings)
