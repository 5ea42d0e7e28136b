SELECT seq, sensor_id, b.s AS best_seq, b.t AS best_ts_ms, b.v AS best_temperature FROM (
  SELECT seq, sensor_id, arg_max({'s': seq, 't': ts_ms, 'v': temperature}, {'v': temperature, 'a': -ts_ms, 'b': -seq})
    OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL)
