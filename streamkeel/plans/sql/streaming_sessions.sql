WITH a AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM readings),
kept AS (SELECT seq, sensor_id, ts_ms, temperature FROM a WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL AND (p IS NULL OR ts_ms >= p - 14400000)),
s AS (SELECT *, CASE WHEN lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) IS NULL OR ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) > 5000 THEN 1 ELSE 0 END AS st FROM kept),
g AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT sensor_id, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 5000) AS session_end,
  count(*) AS n_rows, arg_min(temperature, (ts_ms, seq)) AS first_temperature
FROM g GROUP BY sensor_id, sid
