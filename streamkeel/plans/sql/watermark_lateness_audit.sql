SELECT seq, ts_ms, wm_ms, coalesce(ts_ms < wm_ms, false) AS behind FROM (
  SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm_ms FROM readings)
