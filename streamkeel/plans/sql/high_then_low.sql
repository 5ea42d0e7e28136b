SELECT sensor_id, seq AS high_seq, low_seq, temperature AS high_temp, low_temp FROM (
  SELECT *, first_value(CASE WHEN temperature < 15 THEN seq END IGNORE NULLS) OVER f AS low_seq,
    first_value(CASE WHEN temperature < 15 THEN ts_ms END IGNORE NULLS) OVER f AS low_ts,
    first_value(CASE WHEN temperature < 15 THEN temperature END IGNORE NULLS) OVER f AS low_temp
  FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL WINDOW f AS (PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
WHERE temperature > 30 AND low_ts - ts_ms < 30000
