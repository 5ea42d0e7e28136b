SELECT sensor_id, CAST((rn - 1) // 5 AS BIGINT) AS window_index,
  arg_min(seq, rn) AS first_seq, arg_max(seq, rn) AS last_seq,
  list_reduce(list(temperature ORDER BY rn), lambda a, v: (a + v) / 2) AS fold_value
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS rn FROM readings WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL)
GROUP BY sensor_id, (rn - 1) // 5 HAVING count(*) = 5
