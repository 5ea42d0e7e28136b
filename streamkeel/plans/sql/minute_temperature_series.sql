WITH one AS (
    SELECT DISTINCT ON (sensor_id, ts_ms) sensor_id, ts_ms, temperature FROM readings
    WHERE sensor_id <> '' AND temperature BETWEEN -50 AND 100 ORDER BY sensor_id, ts_ms, seq),
minute AS (SELECT sensor_id, ts_ms - ts_ms % 60000 AS start_ms, count(*) AS n, avg(temperature) AS mean FROM one GROUP BY ALL),
every AS (SELECT sensor_id, unnest(generate_series(min(start_ms), max(start_ms), 60000)) AS start_ms FROM minute GROUP BY sensor_id)
SELECT e.sensor_id, make_timestamp(e.start_ms * 1000) AS minute, coalesce(m.n, 0) AS n_readings,
       last_value(m.mean IGNORE NULLS) OVER (PARTITION BY e.sensor_id ORDER BY e.start_ms) AS avg_temp, m.n IS NULL AS carried
FROM every e LEFT JOIN minute m ON e.sensor_id = m.sensor_id AND e.start_ms = m.start_ms
