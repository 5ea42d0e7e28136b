WITH e AS (SELECT DISTINCT ON (event_id) event_id, order_id, user_id, lower(trim(event_type)) AS event_type, amount, ts_ms FROM order_events),
c AS (SELECT *, first_value(CASE WHEN event_type = 'pay' THEN event_id END IGNORE NULLS) OVER f AS pay_id,
    first_value(CASE WHEN event_type = 'pay' THEN ts_ms END IGNORE NULLS) OVER f AS pay_ts
  FROM e WINDOW f AS (PARTITION BY order_id ORDER BY ts_ms, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
cr AS (SELECT *, coalesce(pay_ts - ts_ms < 900000, false) AS paid FROM c WHERE event_type = 'create'),
canc AS (SELECT order_id, bool_or(event_type = 'cancel') AS cancelled FROM e GROUP BY order_id)
SELECT epoch_ms(ts_ms - (ts_ms % 3600000)) AS hour, count(*) AS n_created, count(*) FILTER (WHERE paid) AS n_paid,
  count(*) FILTER (WHERE NOT paid) AS n_timed_out, count(*) FILTER (WHERE coalesce(cancelled, false)) AS n_cancelled,
  coalesce(sum(amount) FILTER (WHERE paid), 0.0) AS paid_amount, 100.0 * count(*) FILTER (WHERE paid) / count(*) AS conversion_pct
FROM cr LEFT JOIN canc USING (order_id) GROUP BY 1
