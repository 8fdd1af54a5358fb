-- Hourly count, minimum, maximum and mean per counter series.
SELECT server, lower(path) AS path, instance_name, date_trunc('hour', ts) AS hour,
       count(*) AS samples, min(cooked_value) AS min_value, max(cooked_value) AS max_value,
       avg(cooked_value) AS avg_value
FROM (SELECT DISTINCT * FROM counter_samples) s
WHERE cooked_value::VARCHAR NOT IN ('nan', '-nan')
GROUP BY ALL
