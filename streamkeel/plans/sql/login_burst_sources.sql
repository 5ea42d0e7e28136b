WITH failure AS (
    SELECT lower(trim(ip, ' ')) AS ip, ts_ms, user_id FROM (
        SELECT ip, ts_ms, user_id, status FROM logins UNION ALL SELECT ip, ts_ms, user_id, status FROM gateway_logins)
    WHERE lower(trim(status, ' ')) = 'fail' AND trim(ip, ' ') <> ''),
start AS (
    SELECT a.ip, a.ts_ms FROM (SELECT DISTINCT ip, ts_ms FROM failure) a
    JOIN failure b ON a.ip = b.ip AND b.ts_ms >= a.ts_ms AND b.ts_ms < a.ts_ms + 300000
    GROUP BY a.ip, a.ts_ms HAVING count(DISTINCT b.user_id) >= 3),
numbered AS (
    SELECT ip, ts_ms, sum(fresh) OVER (PARTITION BY ip ORDER BY ts_ms) AS burst FROM (
        SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY ip ORDER BY ts_ms) < 300000 THEN 0 ELSE 1 END AS fresh FROM start)),
span AS (SELECT ip, burst, min(ts_ms) AS lo, max(ts_ms) + 300000 AS hi FROM numbered GROUP BY ip, burst)
SELECT s.ip, min(f.ts_ms) AS first_ts_ms, max(f.ts_ms) AS last_ts_ms, count(*) AS n_failures, count(DISTINCT f.user_id) AS n_users
FROM span s JOIN failure f ON s.ip = f.ip AND f.ts_ms >= s.lo AND f.ts_ms < s.hi GROUP BY s.ip, s.burst
