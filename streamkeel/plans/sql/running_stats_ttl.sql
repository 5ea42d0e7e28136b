WITH a AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) IS NULL OR ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) >= 600000 THEN 1 ELSE 0 END AS st
  FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL),
b AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment FROM a)
SELECT seq, sensor_id, st = 1 AS is_first,
  CAST(floor((ts_ms - min(ts_ms) OVER s) / 1000) AS BIGINT) AS seconds_since_first,
  avg(temperature) OVER s AS avg_so_far, count(*) OVER s AS n_so_far
FROM b WINDOW s AS (PARTITION BY sensor_id, segment ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
