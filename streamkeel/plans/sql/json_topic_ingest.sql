SELECT "partition", "offset", sensor_id, temperature, ts_ms, CAST(epoch_ms(ts_ms) AS DATE) AS event_date FROM (
  SELECT "partition", "offset", json_extract_string(CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value ELSE '{}' END, '$.sensorId') AS sensor_id,
    TRY_CAST(json_extract_string(CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value ELSE '{}' END, '$.temperature') AS DOUBLE) AS temperature,
    TRY_CAST(json_extract_string(CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value ELSE '{}' END, '$.ts') AS BIGINT) AS ts_ms
  FROM (SELECT DISTINCT topic, "partition", "offset", broker_ts, msg_key, value FROM payloads) WHERE topic = 'sensor-json' AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND ts_ms IS NOT NULL
