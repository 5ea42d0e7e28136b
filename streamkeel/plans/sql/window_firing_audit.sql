WITH a AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm,
    max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 5000 AS wm_after FROM readings),
w AS (SELECT sensor_id, ts_ms - (ts_ms % 10000) AS ws, count(*) AS n_on_time FROM a
  WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL AND (wm IS NULL OR wm < ts_ms - (ts_ms % 10000) + 10000) GROUP BY ALL),
marks AS (SELECT DISTINCT wm_after FROM a),
ends AS (SELECT DISTINCT ws + 10000 AS we FROM w),
fired AS (SELECT e.we, m.wm_after AS fire FROM ends e ASOF LEFT JOIN marks m ON m.wm_after >= e.we)
SELECT w.sensor_id, epoch_ms(w.ws) AS window_start, epoch_ms(w.ws + 10000) AS window_end, w.n_on_time, f.fire AS fire_wm_ms
FROM w LEFT JOIN fired f ON f.we = w.ws + 10000
