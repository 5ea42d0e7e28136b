WITH one AS (SELECT sensor_id, ts_ms, min_by(temperature, seq) AS temperature FROM readings
        WHERE sensor_id <> '' AND temperature BETWEEN -50 AND 100 GROUP BY sensor_id, ts_ms),
hourly AS (SELECT sensor_id, make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour, workshop, avg(temperature) AS avg_temp
           FROM one JOIN sensor_meta USING (sensor_id) WHERE workshop IS NOT NULL GROUP BY ALL)
SELECT a.sensor_id, a.hour, a.workshop, a.avg_temp, count(*) AS n_neighbours, median(b.avg_temp) AS neighbour_temp
FROM hourly a JOIN hourly b ON a.workshop = b.workshop AND a.hour = b.hour AND a.sensor_id <> b.sensor_id GROUP BY ALL
