-- Restarts: total wait time or a cumulative counter falling between consecutive reads.
WITH w AS (SELECT server, collected_at, sum(wait_time_ms) AS total FROM (SELECT DISTINCT * FROM wait_stats) GROUP BY ALL),
wl AS (SELECT *, LAG(total) OVER v AS p_total, LAG(collected_at) OVER v AS p_at FROM w
       WINDOW v AS (PARTITION BY server ORDER BY collected_at)),
c AS (SELECT DISTINCT server, rtrim(counter_name) AS counter, rtrim(instance_name) AS instance, ts, cntr_value FROM os_counters),
cl AS (SELECT *, LAG(cntr_value) OVER v AS p_value, LAG(ts) OVER v AS p_ts FROM c
       WINDOW v AS (PARTITION BY server, counter, instance ORDER BY ts))
SELECT server, 'wait_stats' AS source, collected_at AS detected_at, p_at AS previous_at FROM wl WHERE total < p_total
UNION ALL
SELECT server, 'os_counters', ts, max(p_ts) FROM cl WHERE cntr_value < p_value GROUP BY server, ts
