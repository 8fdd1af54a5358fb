-- Transactions per second between consecutive reads of each instance's counter.
WITH r AS (
  SELECT DISTINCT server, rtrim(instance_name) AS instance_name, ts, cntr_value FROM os_counters
  WHERE lower(rtrim(counter_name)) = 'transactions/sec'
),
p AS (
  SELECT *, LAG(ts) OVER w AS previous_ts, cntr_value - LAG(cntr_value) OVER w AS d
  FROM r WINDOW w AS (PARTITION BY server, instance_name ORDER BY ts)
)
SELECT server, instance_name, ts, previous_ts, CASE WHEN d < 0 THEN NULL ELSE d END AS delta,
       CASE WHEN d < 0 THEN NULL ELSE d / ((epoch_us(ts) - epoch_us(previous_ts)) / 1e6) END AS rate
FROM p WHERE previous_ts IS NOT NULL
