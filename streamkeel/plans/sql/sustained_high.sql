WITH a AS (SELECT *, sum(CASE WHEN temperature > 25 THEN 0 ELSE 1 END) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL),
h AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, run ORDER BY ts_ms, seq) AS p,
    sum(temperature) OVER (PARTITION BY sensor_id, run ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM a WHERE temperature > 25)
SELECT x.sensor_id, x.seq AS first_seq, y.seq AS last_seq, y.p - x.p + 1 AS n,
  (y.c - x.c + x.temperature) / (y.p - x.p + 1) AS mean_temp, x.temperature AS first_temp, y.temperature AS last_temp
FROM h x JOIN h y ON x.sensor_id = y.sensor_id AND x.run = y.run AND y.p >= x.p AND y.ts_ms - x.ts_ms < 15000
