WITH a AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) IS NULL OR ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) > 5000 THEN 1 ELSE 0 END AS st
  FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL),
b AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM a)
SELECT sensor_id, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 5000) AS session_end,
  count(*) AS n_rows, arg_min(temperature, (ts_ms, seq)) AS first_temperature
FROM b GROUP BY sensor_id, sid
