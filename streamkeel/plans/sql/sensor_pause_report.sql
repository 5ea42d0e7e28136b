SELECT sensor_id, before_seq, before_ts_ms, before_temperature, seq AS after_seq, ts_ms AS after_ts_ms, temperature AS after_temperature,
       ts_ms - before_ts_ms AS pause_ms
FROM (SELECT *, lag(seq) OVER w AS before_seq, lag(ts_ms) OVER w AS before_ts_ms, lag(temperature) OVER w AS before_temperature
      FROM readings WHERE sensor_id <> '' AND temperature IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, seq))
WHERE ts_ms - before_ts_ms >= 600000
