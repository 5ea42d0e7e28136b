SELECT "partition", "offset", topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS record_id,
  'Processed: ' || value AS out_value FROM (SELECT DISTINCT topic, "partition", "offset", broker_ts, msg_key, value FROM payloads) WHERE topic = 'sensor-json'
