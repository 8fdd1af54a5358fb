-- Wait accrued between each poll and the server's previous poll, per wait type.
WITH w AS (SELECT DISTINCT * FROM wait_stats),
polls AS (
  SELECT server, collected_at,
         LAG(collected_at) OVER (PARTITION BY server ORDER BY collected_at) AS previous_at
  FROM (SELECT DISTINCT server, collected_at FROM w)
),
pairs AS (
  SELECT c.server, c.collected_at, p.collected_at AS previous_at, c.wait_type,
         c.wait_time_ms - p.wait_time_ms AS dw, c.signal_wait_time_ms - p.signal_wait_time_ms AS ds,
         c.waiting_tasks_count - p.waiting_tasks_count AS dt
  FROM w c JOIN polls q ON c.server = q.server AND c.collected_at = q.collected_at
  JOIN w p ON p.server = c.server AND p.wait_type = c.wait_type AND p.collected_at = q.previous_at
)
SELECT server, collected_at, previous_at, wait_type,
       CASE WHEN dw < 0 OR dt < 0 THEN NULL ELSE dw END AS d_wait_ms,
       CASE WHEN dw < 0 OR dt < 0 THEN NULL ELSE ds END AS d_signal_ms,
       CASE WHEN dw < 0 OR dt < 0 THEN NULL ELSE dt END AS d_tasks,
       (epoch_us(collected_at) - epoch_us(previous_at)) / 1e6 AS interval_s
FROM pairs
