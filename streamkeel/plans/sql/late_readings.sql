WITH a AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm FROM readings)
SELECT seq, sensor_id, ts_ms, temperature, wm AS wm_ms, epoch_ms(ts_ms - (ts_ms % 10000)) AS window_start
FROM a
WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL
  AND wm >= ts_ms - (ts_ms % 10000) + 12000
