WITH r AS (
  SELECT *, CASE WHEN sensor_id IS NULL OR sensor_id = '' THEN 'missing_key'
                 WHEN temperature IS NULL THEN 'missing_value'
                 WHEN temperature < -50 OR temperature > 100 THEN 'out_of_range' END AS reason
  FROM readings),
firsts AS (SELECT sensor_id, ts_ms, min(seq) AS first_seq FROM r WHERE reason IS NULL GROUP BY ALL)
SELECT r.seq, CASE WHEN reason IS NOT NULL THEN 'invalid'
                   WHEN f.first_seq < r.seq THEN 'duplicate' ELSE 'main' END AS route, reason
FROM r LEFT JOIN firsts f ON r.sensor_id = f.sensor_id AND r.ts_ms = f.ts_ms
