WITH record AS (SELECT DISTINCT topic, partition, "offset" AS place, broker_ts, value FROM payloads),
json AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value ELSE '{}' END AS body FROM record WHERE topic = 'sensor-json'),
csv AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM record WHERE topic = 'sensor-csv'),
reading AS (
    SELECT topic, partition, place, broker_ts, json_extract_string(body, '$.sensorId') AS sensor_id,
           TRY_CAST(json_extract_string(body, '$.ts') AS BIGINT) AS ts_ms, TRY_CAST(json_extract_string(body, '$.temperature') AS DOUBLE) AS temperature
    FROM json
    UNION ALL
    SELECT topic, partition, place, broker_ts, f[1], CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END,
           CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END
    FROM csv WHERE len(f) = 3),
once AS (
    SELECT DISTINCT ON (sensor_id, ts_ms) sensor_id, ts_ms, temperature FROM reading
    WHERE sensor_id <> '' AND ts_ms IS NOT NULL AND temperature BETWEEN -50 AND 100
    ORDER BY sensor_id, ts_ms, broker_ts, topic, partition, place)
SELECT coalesce(workshop, 'unknown') AS workshop, make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour, count(DISTINCT sensor_id) AS n_sensors,
       count(*) AS n_readings, avg(temperature) AS avg_temp, max(temperature) AS max_temp
FROM once LEFT JOIN sensor_meta USING (sensor_id) GROUP BY ALL
