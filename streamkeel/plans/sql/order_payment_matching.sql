WITH e AS (SELECT DISTINCT ON (event_id) event_id, order_id, user_id, lower(trim(event_type)) AS event_type, amount, ts_ms FROM order_events),
c AS (SELECT *, first_value(CASE WHEN event_type = 'pay' THEN event_id END IGNORE NULLS) OVER f AS pay_id,
    first_value(CASE WHEN event_type = 'pay' THEN ts_ms END IGNORE NULLS) OVER f AS pay_ts
  FROM e WINDOW f AS (PARTITION BY order_id ORDER BY ts_ms, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
cr AS (SELECT *, coalesce(pay_ts - ts_ms < 900000, false) AS paid FROM c WHERE event_type = 'create')
SELECT order_id, event_id AS create_event_id, pay_id AS pay_event_id, user_id, amount,
  CAST(floor((pay_ts - ts_ms) / 1000) AS BIGINT) AS pay_seconds FROM cr WHERE paid
