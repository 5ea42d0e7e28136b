WITH marked AS (
    SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm FROM readings),
placed AS (
    SELECT sensor_id, temperature, ts_ms - ts_ms % 10000 AS start, coalesce(wm >= ts_ms - ts_ms % 10000 + 12000, false) AS late
    FROM marked WHERE sensor_id <> '' AND temperature IS NOT NULL)
SELECT sensor_id, make_timestamp(start * 1000) AS window_start, make_timestamp((start + 10000) * 1000) AS window_end,
       max(temperature) FILTER (NOT late) AS published_max, max(temperature) AS corrected_max, count(*) FILTER (late) AS n_late
FROM placed GROUP BY sensor_id, start HAVING published_max IS DISTINCT FROM corrected_max
