-- Wait accrued by type between consecutive polls; every interval has a row, restarts none.
WITH w AS (
  SELECT server, collected_at, wait_type, max(wait_time_ms) AS ms FROM wait_stats
  WHERE wait_type NOT IN ({benign_wait_types}) GROUP BY ALL
),
intervals AS (
  SELECT server, lag(collected_at) OVER (PARTITION BY server ORDER BY collected_at) AS p, collected_at AS c
  FROM (SELECT DISTINCT server, collected_at FROM wait_stats)
),
parts AS (
  SELECT i.server, i.p, i.c, b.wait_type, b.ms - a.ms AS ms
  FROM intervals i LEFT JOIN (w a JOIN w b ON a.server = b.server AND a.wait_type = b.wait_type)
    ON a.server = i.server AND a.collected_at = i.p AND b.collected_at = i.c
  WHERE i.p IS NOT NULL
)
SELECT * FROM parts QUALIFY coalesce(min(ms) OVER (PARTITION BY server, c), 0) >= 0
