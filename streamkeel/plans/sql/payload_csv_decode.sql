WITH d AS (SELECT "partition", "offset", value, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM (SELECT DISTINCT topic, "partition", "offset", broker_ts, msg_key, value FROM payloads) WHERE topic = 'sensor-csv'),
c AS (SELECT *, len(f) = 3 AND length(value) > 0 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok FROM d)
SELECT "partition", "offset", coalesce(ok, false) AS ok, CASE WHEN ok THEN f[1] END AS sensor_id,
  CASE WHEN ok THEN TRY_CAST(f[2] AS BIGINT) END AS ts_ms, CASE WHEN ok THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS temperature FROM c
