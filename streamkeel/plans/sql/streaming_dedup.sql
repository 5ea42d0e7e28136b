WITH a AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM readings),
kept AS (SELECT seq, sensor_id, ts_ms, temperature FROM a WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL AND (p IS NULL OR ts_ms >= p - 14400000))
SELECT sensor_id, ts_ms, min(seq) AS seq, arg_min(temperature, seq) AS temperature FROM kept GROUP BY sensor_id, ts_ms
