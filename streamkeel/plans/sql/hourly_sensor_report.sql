WITH r AS (SELECT * FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> ''),
firsts AS (SELECT sensor_id, ts_ms, min(seq) AS fs FROM r WHERE temperature BETWEEN -50 AND 100 GROUP BY ALL),
x AS (SELECT r.*, CASE WHEN temperature IS NULL OR temperature < -50 OR temperature > 100 THEN 'invalid'
                      WHEN f.fs < r.seq THEN 'duplicate' ELSE 'main' END AS route
  FROM r LEFT JOIN firsts f ON r.sensor_id = f.sensor_id AND r.ts_ms = f.ts_ms)
SELECT sensor_id, epoch_ms(ts_ms - (ts_ms % 3600000)) AS hour, count(*) AS n_rows,
  count(*) FILTER (WHERE route = 'invalid') AS n_invalid, count(*) FILTER (WHERE route = 'duplicate') AS n_duplicate,
  count(*) FILTER (WHERE route = 'main') AS n_main,
  avg(temperature) FILTER (WHERE route = 'main') AS avg_temp, min(temperature) FILTER (WHERE route = 'main') AS min_temp,
  max(temperature) FILTER (WHERE route = 'main') AS max_temp,
  count(*) FILTER (WHERE route = 'main' AND (temperature > 30 OR temperature < 18)) AS n_alerts
FROM x GROUP BY 1, 2
