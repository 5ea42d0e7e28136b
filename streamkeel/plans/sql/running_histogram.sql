SELECT seq, sensor_id, map_from_entries(list_filter([
    {'key': 'low', 'value': lo}, {'key': 'moderate', 'value': mo}, {'key': 'high', 'value': hi}], lambda e: e.value > 0)) AS counts FROM (
  SELECT seq, sensor_id,
    count(*) FILTER (WHERE temperature < 20) OVER w AS lo,
    count(*) FILTER (WHERE temperature >= 20 AND temperature < 25) OVER w AS mo,
    count(*) FILTER (WHERE temperature >= 25) OVER w AS hi
  FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
