SELECT user_id, attempt_id AS first_attempt_id, a3 AS last_attempt_id, ts_ms AS first_ts_ms, t3 AS last_ts_ms FROM (
  SELECT *, lower(trim(status)) = 'fail' AS f,
    lead(lower(trim(status)) = 'fail', 1) OVER w AS f2, lead(lower(trim(status)) = 'fail', 2) OVER w AS f3,
    lead(attempt_id, 2) OVER w AS a3, lead(ts_ms, 2) OVER w AS t3
  FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, attempt_id))
WHERE f AND f2 AND f3 AND t3 - ts_ms < 300000
