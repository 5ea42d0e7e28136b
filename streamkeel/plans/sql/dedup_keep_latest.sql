SELECT sensor_id, seq, ts_ms, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms DESC, seq DESC) AS rn FROM readings) WHERE rn = 1
