SELECT seq, coalesce(sensor_id, 'null') || ',' || CAST(ts_ms AS VARCHAR) || ',' ||
  coalesce(CAST(CAST(CAST(CAST(temperature AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR), 'null') AS line
FROM readings
