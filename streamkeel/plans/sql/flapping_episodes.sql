WITH reading AS (
    SELECT sensor_id, seq, ts_ms, boundary, temperature >= boundary AS above FROM readings, (VALUES (20.0::DOUBLE), (30.0::DOUBLE)) b(boundary)
    WHERE sensor_id <> '' AND temperature IS NOT NULL),
crossing AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, boundary ORDER BY ts_ms, seq) AS place FROM (
        SELECT *, lag(above) OVER (PARTITION BY sensor_id, boundary ORDER BY ts_ms, seq) AS was FROM reading)
    WHERE was <> above),
grouped AS (
    SELECT a.sensor_id, a.boundary, a.place FROM crossing a JOIN crossing b
    ON a.sensor_id = b.sensor_id AND a.boundary = b.boundary AND b.place = a.place + 3 WHERE b.ts_ms - a.ts_ms < 60000),
member AS (
    SELECT DISTINCT c.sensor_id, c.boundary, c.place, c.seq, c.ts_ms FROM crossing c JOIN grouped g
    ON c.sensor_id = g.sensor_id AND c.boundary = g.boundary AND c.place BETWEEN g.place AND g.place + 3),
linked AS (
    SELECT m.*, NOT EXISTS (SELECT 1 FROM grouped g WHERE g.sensor_id = m.sensor_id AND g.boundary = m.boundary
                            AND g.place < m.place AND g.place + 3 >= m.place) AS fresh FROM member m),
episode AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY sensor_id, boundary ORDER BY place) AS number FROM linked)
SELECT sensor_id, boundary, min_by(seq, place) AS first_seq, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS n_crossings
FROM episode GROUP BY sensor_id, boundary, number
