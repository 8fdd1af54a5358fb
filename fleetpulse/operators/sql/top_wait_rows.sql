-- Wait types within the 95% cut of each poll, found the way the procedure
-- finds them: a self-join that sums the wait of every row ranked at or before.
WITH w AS (SELECT DISTINCT * FROM wait_stats),
f AS (
  SELECT server, collected_at, wait_type, waiting_tasks_count, wait_time_ms, signal_wait_time_ms,
         ROW_NUMBER() OVER (PARTITION BY server, collected_at ORDER BY wait_time_ms DESC, wait_type) AS rn,
         SUM(wait_time_ms) OVER (PARTITION BY server, collected_at) AS total
  FROM w
  WHERE wait_type NOT IN ({benign_wait_types}) AND waiting_tasks_count <> 0
)
SELECT a.server, a.collected_at, a.wait_type, a.rn, a.waiting_tasks_count, a.wait_time_ms,
       a.signal_wait_time_ms, a.total
FROM f a JOIN f b
  ON a.server = b.server AND a.collected_at = b.collected_at AND b.rn <= a.rn
GROUP BY a.server, a.collected_at, a.wait_type, a.rn, a.waiting_tasks_count, a.wait_time_ms,
         a.signal_wait_time_ms, a.total
HAVING 100 * (SUM(b.wait_time_ms) - a.wait_time_ms) < 95 * a.total
