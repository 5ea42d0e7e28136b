SELECT sensor_id, CAST(rank AS INTEGER) AS rank, seq, temperature FROM (
  SELECT sensor_id, seq, temperature,
    row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC, seq) AS rank
  FROM readings WHERE temperature IS NOT NULL) WHERE rank <= 2
