WITH firsts AS (SELECT sensor_id, ts_ms, min(seq) AS fs FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL AND temperature BETWEEN -50 AND 100 GROUP BY ALL),
c AS (SELECT r.* FROM readings r JOIN firsts f ON r.sensor_id = f.sensor_id AND r.ts_ms = f.ts_ms AND r.seq = f.fs)
SELECT coalesce(m.area, 'unknown') AS area, epoch_ms(ts_ms - (ts_ms % 300000)) AS window_start,
  epoch_ms(ts_ms - (ts_ms % 300000) + 300000) AS window_end, count(DISTINCT c.sensor_id) AS n_sensors,
  count(*) AS n_rows, avg(temperature) AS avg_temp, max(temperature) AS max_temp
FROM c LEFT JOIN sensor_meta m ON c.sensor_id = m.sensor_id GROUP BY 1, 2, 3
