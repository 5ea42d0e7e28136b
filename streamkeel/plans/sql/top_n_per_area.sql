SELECT area, CAST(rank AS INTEGER) AS rank, seq, sensor_id, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY temperature DESC, seq) AS rank FROM (
    SELECT seq, sensor_id, temperature,
      CASE WHEN sensor_id IN ('sensor_1', 'sensor_2') THEN 'east'
           WHEN sensor_id IN ('sensor_3', 'sensor_4') THEN 'west' ELSE 'south' END AS area
    FROM readings WHERE temperature IS NOT NULL)) WHERE rank <= 2
