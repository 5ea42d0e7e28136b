SELECT sensor_id, seq AS before_seq, nseq AS after_seq, epoch_ms(ts_ms) AS silent_from, epoch_ms(nts) AS silent_to, nts - ts_ms AS silence_ms
FROM (SELECT *, lead(seq) OVER w AS nseq, lead(ts_ms) OVER w AS nts FROM readings
      WHERE sensor_id IS NOT NULL AND sensor_id <> '' AND temperature IS NOT NULL
      WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, seq))
WHERE nts - ts_ms BETWEEN 6000 AND 45000
