WITH created AS (
    SELECT DISTINCT ON (event_id) event_id, order_id, user_id, amount, ts_ms FROM order_events WHERE lower(trim(event_type, ' ')) = 'create'),
viewed AS (
    SELECT c.event_id, v.item_id, v.ts_ms, row_number() OVER (PARTITION BY c.event_id ORDER BY v.ts_ms DESC, v.item_id DESC) AS place
    FROM created c JOIN user_behavior v
    ON v.user_id = c.user_id AND v.ts_ms BETWEEN c.ts_ms - 1800000 AND c.ts_ms AND lower(trim(v.behavior, ' ')) = 'pv')
SELECT c.event_id AS create_event_id, c.order_id, c.user_id, c.amount, c.ts_ms AS create_ts_ms, v.item_id, v.ts_ms AS view_ts_ms
FROM created c LEFT JOIN viewed v ON v.event_id = c.event_id AND v.place = 1
