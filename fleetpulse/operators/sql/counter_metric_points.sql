-- Selected counters averaged over aligned minutes and named as gauges.
WITH s AS (
  SELECT DISTINCT * FROM counter_samples WHERE cooked_value::VARCHAR NOT IN ('nan', '-nan')
),
parts AS (
  SELECT *, lower(path) AS lpath,
         regexp_replace(regexp_extract(lower(path), '^\\\\[^\\]*\\(.*)\\[^\\]*$', 1), '\(.*\)$', '') AS obj,
         split_part(lower(path), '\', -1) AS counter
  FROM s
),
sel AS (
  SELECT * FROM parts
  WHERE obj || '\' || counter IN ({counter_path_pairs})
    AND (instance_name IS NULL OR lower(instance_name) NOT IN ('model', 'master', 'msdb', 'mssqlsystemresource'))
)
SELECT 'sqlserver.' || replace(replace(replace(replace(counter, '.', ''), ' ', '_'), '/', '_'), '%', 'pct') AS metric,
       'gauge' AS type, time_bucket(INTERVAL 60 SECOND, ts) + INTERVAL 60 SECOND AS ts,
       avg(cooked_value) AS value, server AS host,
       ['role:', 'app:', 'instance:' || CASE WHEN instance_name IS NULL OR instance_name = '' THEN '_total' ELSE instance_name END] AS tags,
       lpath AS path
FROM sel
GROUP BY server, lpath, counter, instance_name, time_bucket(INTERVAL 60 SECOND, ts)
