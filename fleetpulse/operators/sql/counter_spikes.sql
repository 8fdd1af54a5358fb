-- Samples more than four standard deviations above their series' previous ten minutes.
WITH s AS (
  SELECT DISTINCT server, lower(path) AS path, instance_name, ts, cooked_value AS value, landed_at, path AS raw_path
  FROM counter_samples WHERE cooked_value::VARCHAR NOT IN ('nan', '-nan')
),
b AS (
  SELECT a.server, a.path, a.instance_name, a.ts, a.value, count(o.value) AS n, avg(o.value) AS m,
         stddev_pop(o.value) AS sd
  FROM s a JOIN s o ON o.server = a.server AND o.path = a.path
                   AND o.instance_name IS NOT DISTINCT FROM a.instance_name
                   AND o.ts >= a.ts - INTERVAL 10 MINUTE AND o.ts < a.ts
  GROUP BY a.server, a.path, a.instance_name, a.ts, a.value, a.landed_at, a.raw_path
)
SELECT server, path, instance_name, ts, value, m AS baseline_mean, sd AS baseline_sd, (value - m) / sd AS z
FROM b WHERE n >= 30 AND sd > 0 AND (value - m) / sd > 4
