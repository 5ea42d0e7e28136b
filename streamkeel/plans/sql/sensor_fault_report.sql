WITH r AS (
    SELECT sensor_id, seq, ts_ms, temperature, lead(ts_ms) OVER w AS next_ms, sum((temperature >= 15)::INT) OVER w AS run,
           last_value(CASE WHEN temperature > 30 THEN seq END IGNORE NULLS) OVER w AS high_seq,
           last_value(CASE WHEN temperature > 30 THEN ts_ms END IGNORE NULLS) OVER w AS high_ms
    FROM readings WHERE sensor_id <> '' AND temperature IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, seq)),
low AS (
    SELECT sensor_id, any_value(high_seq) AS high_seq, any_value(high_ms) AS high_ms, min(ts_ms) AS from_ms, arg_min(seq, (ts_ms, seq)) AS first_low_seq,
           count(*) AS n_low, max(ts_ms) AS silent_from_ms, arg_max({'next': next_ms}, (ts_ms, seq)).next - max(ts_ms) AS silent_ms
    FROM r WHERE temperature < 15 GROUP BY sensor_id, run)
SELECT sensor_id, high_seq, first_low_seq, n_low, silent_from_ms, silent_ms FROM low
WHERE from_ms - high_ms < 30000 AND (silent_ms IS NULL OR silent_ms >= 10000)
