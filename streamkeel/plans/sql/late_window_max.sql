WITH a AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm FROM readings),
b AS (SELECT *, ts_ms - (ts_ms % 10000) AS ws,
  CASE WHEN wm IS NULL OR wm < ts_ms - (ts_ms % 10000) + 10000 THEN 'on_time'
       WHEN wm < ts_ms - (ts_ms % 10000) + 12000 THEN 'late_accepted' ELSE 'dropped' END AS status
  FROM a WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL)
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
  max(temperature) FILTER (WHERE status <> 'dropped') AS max_temp,
  count(*) FILTER (WHERE status = 'on_time') AS n_on_time,
  count(*) FILTER (WHERE status = 'late_accepted') AS n_late_accepted,
  count(*) FILTER (WHERE status = 'dropped') AS n_dropped
FROM b GROUP BY sensor_id, ws
