SELECT sensor_id, 'data' AS kind, seq, ts_ms FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL
UNION ALL
SELECT sensor_id, 'timeout', CAST(NULL AS BIGINT), ts_ms + 10000 FROM (
  SELECT *, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS nxt FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL) WHERE nxt IS NULL OR nxt >= ts_ms + 10000
