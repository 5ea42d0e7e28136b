SELECT sid AS sensorId, avg(t) AS avgTemp, max(t) AS maxTemp, count(*) AS cnt FROM (
  SELECT json_extract_string(CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value ELSE '{}' END, '$.sensorId') AS sid, TRY_CAST(json_extract_string(CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value ELSE '{}' END, '$.temperature') AS DOUBLE) AS t
  FROM (SELECT DISTINCT topic, "partition", "offset", broker_ts, msg_key, value FROM payloads) WHERE topic = 'sensor-json' AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
WHERE sid IS NOT NULL GROUP BY sid
