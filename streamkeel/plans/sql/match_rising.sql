SELECT sensor_id, first_seq AS start_seq, v1 AS start_temp, v3 AS end_temp, CAST(3 AS BIGINT) AS n FROM (SELECT sensor_id, seq AS first_seq, lead(seq, 2) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS last_seq, temperature AS v1,
    lead(temperature, 1) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS v2, lead(temperature, 2) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS v3,
    lead(ts_ms, 2) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) - ts_ms AS span FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL)
WHERE last_seq IS NOT NULL AND v1 > 20 AND v2 > v1 AND v3 > v2
