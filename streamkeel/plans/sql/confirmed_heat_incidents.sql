WITH one AS (SELECT sensor_id, ts_ms, min_by(temperature, seq) AS temperature FROM readings
        WHERE sensor_id <> '' AND temperature BETWEEN -50 AND 100 GROUP BY sensor_id, ts_ms),
held AS (SELECT *, least(coalesce(lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms), ts_ms + 10000), ts_ms + 10000) AS until_ms FROM one),
hot AS (SELECT workshop, sensor_id, ts_ms, until_ms, temperature FROM held JOIN sensor_meta USING (sensor_id)
        WHERE temperature > 30 AND workshop IS NOT NULL),
edge AS (SELECT workshop, ts_ms AS edge_ms FROM hot UNION SELECT workshop, until_ms FROM hot),
piece AS (SELECT workshop, edge_ms, lead(edge_ms) OVER (PARTITION BY workshop ORDER BY edge_ms) AS ends FROM edge),
confirmed AS (SELECT p.workshop, p.edge_ms, p.ends FROM piece p JOIN hot h ON h.workshop = p.workshop AND h.ts_ms <= p.edge_ms AND h.until_ms >= p.ends
              GROUP BY ALL HAVING count(DISTINCT sensor_id) >= 2),
fresh AS (SELECT *, coalesce(lag(ends) OVER (PARTITION BY workshop ORDER BY edge_ms) < edge_ms, true) AS begins FROM confirmed),
incident AS (SELECT workshop, min(edge_ms) AS start_ms, max(ends) AS end_ms
             FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY workshop ORDER BY edge_ms) AS number FROM fresh) GROUP BY workshop, number)
SELECT i.workshop, start_ms, end_ms, count(DISTINCT sensor_id) AS n_sensors, max(temperature) AS max_temp
FROM incident i JOIN hot h ON h.workshop = i.workshop AND h.ts_ms < i.end_ms AND h.until_ms > i.start_ms GROUP BY ALL
