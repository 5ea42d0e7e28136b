SELECT "partition", "offset", parsed,
  CASE WHEN parsed THEN json_extract_string(CASE WHEN parsed THEN value ELSE '{}' END, '$.sensorId') END AS sensor_id,
  CASE WHEN parsed THEN TRY_CAST(json_extract_string(CASE WHEN parsed THEN value ELSE '{}' END, '$.temperature') AS DOUBLE) END AS temperature,
  CASE WHEN parsed THEN TRY_CAST(json_extract_string(CASE WHEN parsed THEN value ELSE '{}' END, '$.ts') AS BIGINT) END AS ts_ms,
  CASE WHEN parsed THEN epoch_ms(CAST(floor(TRY_CAST(json_extract_string(CASE WHEN parsed THEN value ELSE '{}' END, '$.ts') AS BIGINT) / 1000) AS BIGINT) * 1000) END AS event_time
FROM (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS parsed
  FROM (SELECT DISTINCT topic, "partition", "offset", broker_ts, msg_key, value FROM payloads) WHERE topic = 'sensor-json')
