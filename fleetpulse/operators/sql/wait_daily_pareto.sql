-- Per server and day, the wait types making up 95% of the wait accrued that day.
WITH d AS ({wait_interval_deltas}),
daily AS (
  SELECT server, CAST(collected_at AS DATE) AS day, wait_type, sum(d_wait_ms) AS wait_ms,
         sum(d_tasks) AS tasks
  FROM d WHERE d_wait_ms IS NOT NULL GROUP BY ALL
),
f AS (
  SELECT *, row_number() OVER (PARTITION BY server, day ORDER BY wait_ms DESC, wait_type) AS rn,
         sum(wait_ms) OVER (PARTITION BY server, day) AS total
  FROM daily WHERE wait_type NOT IN ({benign_wait_types}) AND tasks <> 0
),
k AS (
  SELECT a.server, a.day, a.wait_type, a.rn, a.wait_ms, a.tasks, a.total
  FROM f a JOIN f b ON a.server = b.server AND a.day = b.day AND b.rn <= a.rn
  GROUP BY ALL HAVING 100 * (sum(b.wait_ms) - a.wait_ms) < 95 * a.total
)
SELECT server, day, wait_type, CAST(rn AS INTEGER) AS rank, CAST(wait_ms AS BIGINT) AS wait_ms,
       CAST(tasks AS BIGINT) AS tasks,
       CAST(((2 * 100 * wait_ms * 100 + total) // (2 * total)) / 100.0 AS DECIMAL(5,2)) AS pct
FROM k
