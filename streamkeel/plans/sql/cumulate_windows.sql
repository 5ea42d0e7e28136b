SELECT sensor_id, epoch_ms(w) AS window_start, epoch_ms(w + e * 60000) AS window_end,
  count(*) AS n_rows, sum(temperature) AS sum_temp FROM (
  SELECT sensor_id, temperature, ts_ms - (ts_ms % 300000) AS w,
    unnest(range(CAST(((ts_ms % 300000) // 60000) AS BIGINT) + 1, 6)) AS e
  FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL) GROUP BY sensor_id, w, e
