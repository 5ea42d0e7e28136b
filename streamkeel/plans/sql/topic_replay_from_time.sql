SELECT topic, "partition", "offset", broker_ts, msg_key, value FROM (SELECT DISTINCT topic, "partition", "offset", broker_ts, msg_key, value FROM payloads)
WHERE regexp_matches(topic, '^sensor-.*') AND broker_ts >= TIMESTAMPTZ '2024-05-06 12:00:00+00'
