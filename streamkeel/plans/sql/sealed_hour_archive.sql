WITH judged AS (
    SELECT seq, ts_ms - ts_ms % 3600000 AS hour_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm FROM readings),
hours AS (SELECT DISTINCT hour_ms FROM judged),
seal AS (SELECT h.hour_ms, min(j.seq) AS sealed_by_seq FROM hours h LEFT JOIN judged j ON j.wm >= h.hour_ms + 3602000 GROUP BY h.hour_ms)
SELECT make_timestamp(hour_ms * 1000) AS hour, count(*) FILTER (sealed_by_seq IS NULL OR seq < sealed_by_seq) AS n_archived,
       count(*) FILTER (seq >= sealed_by_seq) AS n_late, any_value(sealed_by_seq) AS sealed_by_seq
FROM judged JOIN seal USING (hour_ms) GROUP BY hour_ms
