SELECT seq, 1 AS line_no, 'high temperature warning: ' || coalesce(sensor_id, 'null') AS message
FROM readings WHERE temperature > 20.0
UNION ALL
SELECT seq, 2 AS line_no, 'temperature: ' || CAST(temperature AS VARCHAR) AS message
FROM readings WHERE temperature > 20.0
