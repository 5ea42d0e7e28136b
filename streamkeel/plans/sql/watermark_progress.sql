SELECT minute, sum(n) OVER w AS rows_so_far, max(mx) OVER w AS max_ts_ms, max(mx) OVER w - 3000 AS watermark_ms FROM (
  SELECT date_trunc('minute', timezone('UTC', ingest_ts)) AS minute, count(*) AS n, max(ts_ms) AS mx FROM readings GROUP BY 1)
WINDOW w AS (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
