SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
  list_reduce(list(temperature ORDER BY ts_ms, seq), lambda a, v: (a + v) / 2) AS fold_value,
  count(*) AS n_rows, arg_min(ts_ms, (ts_ms, seq)) AS first_ts_ms
FROM (SELECT *, ts_ms - (ts_ms % 10000) AS ws FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL) GROUP BY sensor_id, ws
