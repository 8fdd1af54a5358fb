-- Runs of trouble signs of a server that are at most 20 minutes apart.
WITH signs AS (
  SELECT server, collected_at AS time, 'engine_down' AS signal FROM process_snapshots
  GROUP BY ALL HAVING count(*) FILTER (WHERE lower(name) = 'sqlservr.exe') = 0
  UNION SELECT server, make_timestamptz(run_date // 10000, run_date // 100 % 100, run_date % 100,
                                        run_time // 10000, run_time // 100 % 100, run_time % 100, 'UTC'), 'job_failed'
  FROM job_runs WHERE step_id = 0 AND run_status = 0
  UNION SELECT server, time, 'replication_error' FROM repl_errors WHERE trim(error_text, ' ') <> ''
  UNION SELECT server, collected_at, 'replica_unhealthy' FROM ag_db_replicas
  WHERE replica_server_name = server AND synchronization_health IS DISTINCT FROM 2
  UNION SELECT server, ts, 'blocking' FROM counter_samples
  WHERE lower(path) LIKE '%\processes blocked' AND cooked_value >= 1 AND NOT isnan(cooked_value)
),
marked AS (
  SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 20 MINUTES, true) AS starts FROM signs
  WINDOW w AS (PARTITION BY server ORDER BY time, signal)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY server ORDER BY time, signal) AS n FROM marked)
SELECT server, min(time) AS started_at, max(time) AS ended_at, count(*) AS events,
       list_sort(list_distinct(list(signal))) AS signals, arg_min(signal, (time, signal)) AS first_signal
FROM numbered GROUP BY server, n
