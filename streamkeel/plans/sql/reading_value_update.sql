WITH u AS (SELECT sensor_id, ts_ms, arg_max(temperature, seq) AS t FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL GROUP BY ALL)
SELECT l.sensor_id, l.ts_ms, coalesce(u.t, l.temperature) AS temperature, u.t IS NOT NULL AS changed
FROM sensor_latest l LEFT JOIN u ON l.sensor_id = u.sensor_id AND l.ts_ms = u.ts_ms
