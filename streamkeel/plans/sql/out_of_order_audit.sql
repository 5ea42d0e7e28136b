SELECT seq, sensor_id, ts_ms, p AS prior_max_ts_ms, p - ts_ms AS lag_ms FROM (
  SELECT seq, sensor_id, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM readings) WHERE ts_ms < p
