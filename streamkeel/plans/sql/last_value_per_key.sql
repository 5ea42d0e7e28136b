SELECT sensor_id, arg_max(temperature, seq) FILTER (WHERE temperature IS NOT NULL) AS last_temperature,
  arg_max(ts_ms, seq) AS last_ts_ms FROM readings GROUP BY sensor_id
