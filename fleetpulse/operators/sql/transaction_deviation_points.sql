-- Hourly transaction deltas, their trailing 24-hour average and the deviation
-- points, in three steps as the hourly job runs them.
WITH reads AS (
  SELECT DISTINCT * FROM os_counters
  WHERE lower(rtrim(counter_name)) = 'transactions/sec' AND lower(rtrim(instance_name)) = '_total'
),
inside AS (
  SELECT *, date_trunc('hour', ts) AS h FROM reads
  WHERE ts < date_trunc('hour', ts) + INTERVAL 59 MINUTE
),
deltas AS (
  SELECT server, max(ts) AS time, arg_max(cntr_value, ts) - arg_min(cntr_value, ts) AS total
  FROM inside GROUP BY server, h HAVING count(*) >= 2
),
averaged AS (
  SELECT a.server, a.time, a.total,
         CAST(trunc(sum(b.total) / count(b.total)) AS BIGINT) AS avg_total
  FROM deltas a JOIN deltas b
    ON a.server = b.server AND b.time BETWEEN a.time - INTERVAL 24 HOUR AND a.time
  GROUP BY a.server, a.time, a.total
),
dev AS (
  SELECT *, CASE WHEN total = 0 THEN NULL
                 ELSE CAST(trunc(((total - avg_total) * 100) / total) AS BIGINT) END AS deviation
  FROM averaged
)
SELECT 'sqlserver.TransactioCountThreshold' AS metric, 'gauge' AS type, time AS ts,
       CAST(deviation AS DOUBLE) AS value, server AS host, ['host:' || server] AS tags
FROM dev WHERE deviation >= 0
