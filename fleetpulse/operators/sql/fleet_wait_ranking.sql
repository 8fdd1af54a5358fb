-- Fleet-wide daily ranking of wait types by accrued wait.
WITH d AS ({wait_interval_deltas}),
daily AS (
  SELECT CAST(collected_at AS DATE) AS day, wait_type, sum(d_wait_ms) / 1000.0 AS wait_s,
         count(DISTINCT CASE WHEN d_wait_ms > 0 THEN server END) AS servers
  FROM d WHERE d_wait_ms IS NOT NULL AND wait_type NOT IN ({benign_wait_types})
  GROUP BY ALL HAVING sum(d_wait_ms) > 0
)
SELECT day, wait_type, CAST(wait_s AS DOUBLE) AS wait_s, servers,
       CAST(dense_rank() OVER (PARTITION BY day ORDER BY wait_s DESC) AS INTEGER) AS rank
FROM daily
