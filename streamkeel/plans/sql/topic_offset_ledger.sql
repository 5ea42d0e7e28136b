WITH record AS (SELECT topic, partition, "offset" AS place, count(*) - 1 AS again FROM payloads GROUP BY ALL),
numbered AS (SELECT *, place - row_number() OVER (PARTITION BY topic, partition ORDER BY place) AS run FROM record),
span AS (SELECT topic, partition, min(place) AS first_offset, max(place) AS last_offset, sum(again)::BIGINT AS n_redelivered
         FROM numbered GROUP BY topic, partition, run)
SELECT *, coalesce(first_offset - lag(last_offset) OVER (PARTITION BY topic, partition ORDER BY first_offset) - 1, 0) AS n_missing_before
FROM span
