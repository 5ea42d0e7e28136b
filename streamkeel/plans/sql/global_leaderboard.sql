SELECT CAST(row_number() OVER (ORDER BY temperature DESC, seq) AS INTEGER) AS rank, seq, sensor_id, temperature
FROM readings WHERE temperature IS NOT NULL ORDER BY temperature DESC, seq LIMIT 3
