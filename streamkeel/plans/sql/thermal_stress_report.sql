WITH one AS (SELECT sensor_id, ts_ms, min_by(temperature, seq) AS temperature FROM readings
        WHERE sensor_id <> '' AND temperature BETWEEN -50 AND 100 GROUP BY sensor_id, ts_ms),
held AS (SELECT *, least(coalesce(lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms), ts_ms + 10000), ts_ms + 10000) AS until_ms FROM one),
dated AS (SELECT *, make_timestamp(ts_ms * 1000)::DATE AS day, until_ms - ts_ms AS ms FROM held),
climbed AS (SELECT *, temperature - min(temperature) OVER (PARTITION BY sensor_id, day ORDER BY ts_ms) AS rise FROM dated)
SELECT sensor_id, day, sum(ms)::BIGINT AS observed_ms, sum(temperature * ms) / sum(ms) AS avg_temp,
       coalesce(sum(ms) FILTER (temperature > 30), 0)::BIGINT AS hot_ms, coalesce(sum(ms) FILTER (temperature < 18), 0)::BIGINT AS cold_ms,
       max(rise) AS max_rise
FROM climbed GROUP BY sensor_id, day
