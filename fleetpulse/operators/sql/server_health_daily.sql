-- One daily health row per server with any telemetry.
WITH jd AS (SELECT *, make_date(run_date // 10000, run_date // 100 % 100, run_date % 100) AS day FROM job_runs),
k AS (
  SELECT DISTINCT server, CAST(collected_at AS DATE) AS day FROM wait_stats
  UNION SELECT DISTINCT server, CAST(collected_at AS DATE) FROM file_io_stats
  UNION SELECT DISTINCT server, day FROM jd
  UNION SELECT DISTINCT server, CAST(collected_at AS DATE) FROM ag_db_replicas
  UNION SELECT DISTINCT server, CAST(collected_at AS DATE) FROM session_requests
),
wd AS ({wait_interval_deltas}),
tw AS (
  SELECT server, day, wait_type AS top_wait FROM (
    SELECT server, CAST(collected_at AS DATE) AS day, wait_type, sum(d_wait_ms) AS w FROM wd
    WHERE d_wait_ms IS NOT NULL AND wait_type NOT IN ({benign_wait_types}) GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY server, day ORDER BY w DESC, wait_type) = 1
),
fl AS (SELECT server, CAST(collected_at AS DATE) AS day, max(read_latency_ms) AS max_read_latency_ms
       FROM ({file_latency_intervals}) GROUP BY ALL),
fj AS (SELECT server, day, count(DISTINCT instance_id) AS failed_steps FROM jd WHERE run_status = 0 GROUP BY ALL),
ag AS (SELECT server, CAST(collected_at AS DATE) AS day,
              max((epoch_us(collected_at) - epoch_us(last_commit_time)) / 1e6) AS max_commit_lag_s
       FROM ag_db_replicas GROUP BY ALL),
se AS (SELECT server, CAST(collected_at AS DATE) AS day, max(total_elapsed_time // 1000) AS max_elapsed_s
       FROM session_requests WHERE session_id > 50 GROUP BY ALL)
SELECT k.server, k.day, tw.top_wait, fl.max_read_latency_ms, coalesce(fj.failed_steps, 0) AS failed_steps,
       ag.max_commit_lag_s, se.max_elapsed_s
FROM k LEFT JOIN tw USING (server, day) LEFT JOIN fl USING (server, day) LEFT JOIN fj USING (server, day)
       LEFT JOIN ag USING (server, day) LEFT JOIN se USING (server, day)
