WITH event AS (
    SELECT DISTINCT ON (event_id) event_id AS id, order_id, lower(trim(event_type, ' ')) AS kind, amount FROM order_events
    UNION ALL SELECT DISTINCT ON (refund_id) refund_id, order_id, 'desk', amount FROM desk_refunds WHERE order_id IS NOT NULL)
SELECT order_id, CASE WHEN count(*) FILTER (kind = 'pay') = 0 THEN 'refund_without_pay' ELSE 'paid_twice' END AS issue,
       coalesce(list(id ORDER BY id) FILTER (kind = 'pay'), []) AS pay_event_ids,
       coalesce(list(id ORDER BY id) FILTER (kind = 'refund'), []) AS refund_event_ids,
       coalesce(list(id ORDER BY id) FILTER (kind = 'desk'), []) AS desk_refund_ids,
       coalesce(sum(amount) FILTER (kind = 'pay'), 0) AS paid_amount, coalesce(sum(amount) FILTER (kind <> 'pay'), 0) AS refunded_amount
FROM event WHERE kind IN ('pay', 'refund', 'desk') GROUP BY order_id
HAVING count(*) FILTER (kind = 'pay') <> 1
