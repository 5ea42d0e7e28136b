WITH event AS (SELECT item_id, user_id, lower(trim(behavior, ' ')) AS kind, ts_ms FROM user_behavior),
viewer AS (SELECT item_id, user_id, min(ts_ms) AS at FROM event WHERE kind = 'pv' GROUP BY ALL)
SELECT v.item_id, count(DISTINCT v.user_id) AS n_viewers,
       count(DISTINCT CASE WHEN e.kind = 'cart' THEN v.user_id END) AS n_carted,
       count(DISTINCT CASE WHEN e.kind = 'buy' THEN v.user_id END) AS n_bought,
       100.0::DOUBLE * count(DISTINCT CASE WHEN e.kind = 'buy' THEN v.user_id END) / count(DISTINCT v.user_id) AS conversion_pct
FROM viewer v LEFT JOIN event e ON e.item_id = v.item_id AND e.user_id = v.user_id AND e.ts_ms >= v.at GROUP BY v.item_id
