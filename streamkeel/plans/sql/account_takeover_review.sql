WITH attempt AS (
    SELECT user_id, attempt_id, ts_ms, lower(trim(status, ' ')) AS status,
           row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, attempt_id) AS place FROM logins),
placed AS (
    SELECT *, max(CASE WHEN status <> 'fail' THEN place ELSE 0 END) OVER (
        PARTITION BY user_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stop FROM attempt),
taken AS (
    SELECT s.user_id, s.attempt_id, s.ts_ms, min(f.ts_ms) AS first_ms, count(*) AS n,
           max(CASE WHEN f.place = s.place - 3 THEN f.ts_ms END) AS third
    FROM placed s JOIN attempt f ON f.user_id = s.user_id AND f.place > coalesce(s.stop, 0) AND f.place < s.place
    WHERE s.status = 'success' GROUP BY ALL HAVING count(*) >= 3),
pay AS (SELECT DISTINCT ON (event_id) 'user_' || user_id AS user_id, ts_ms, amount FROM order_events
        WHERE lower(trim(event_type, ' ')) = 'pay')
SELECT t.user_id, t.attempt_id AS success_attempt_id, t.ts_ms AS success_ts_ms, t.first_ms AS first_failure_ts_ms, t.n AS n_failures,
       count(p.ts_ms) AS n_payments, coalesce(sum(p.amount), 0) AS paid_amount
FROM taken t LEFT JOIN pay p ON p.user_id = t.user_id AND p.ts_ms >= t.ts_ms AND p.ts_ms < t.ts_ms + 900000
WHERE t.ts_ms - t.third < 300000 GROUP BY ALL
