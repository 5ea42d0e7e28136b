SELECT 'reading' AS source, seq AS source_id, sensor_id AS entity, ts_ms, temperature AS value, CAST(NULL AS VARCHAR) AS label FROM readings
UNION ALL SELECT 'order', event_id, order_id, ts_ms, amount, event_type FROM order_events
UNION ALL SELECT 'login', attempt_id, user_id, ts_ms, CAST(NULL AS DOUBLE), status FROM logins
