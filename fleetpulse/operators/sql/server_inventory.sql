-- Per server and source table: first and last event time and rows.
SELECT server, 'counter_samples' AS source, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS total_rows FROM counter_samples GROUP BY server
UNION ALL SELECT server, 'wait_stats', min(collected_at), max(collected_at), count(*) FROM wait_stats GROUP BY server
UNION ALL SELECT server, 'file_io_stats', min(collected_at), max(collected_at), count(*) FROM file_io_stats GROUP BY server
UNION ALL SELECT server, 'os_counters', min(ts), max(ts), count(*) FROM os_counters GROUP BY server
UNION ALL SELECT server, 'session_requests', min(collected_at), max(collected_at), count(*) FROM session_requests GROUP BY server
UNION ALL SELECT server, 'job_runs',
       min(make_timestamptz(run_date // 10000, run_date // 100 % 100, run_date % 100, run_time // 10000, run_time // 100 % 100, run_time % 100, 'UTC')),
       max(make_timestamptz(run_date // 10000, run_date // 100 % 100, run_date % 100, run_time // 10000, run_time // 100 % 100, run_time % 100, 'UTC')),
       count(*) FROM job_runs GROUP BY server
UNION ALL SELECT server, 'job_activity', min(collected_at), max(collected_at), count(*) FROM job_activity GROUP BY server
UNION ALL SELECT server, 'repl_errors', min(time), max(time), count(*) FROM repl_errors GROUP BY server
UNION ALL SELECT server, 'repl_monitor', min(collected_at), max(collected_at), count(*) FROM repl_monitor GROUP BY server
UNION ALL SELECT server, 'ag_db_replicas', min(collected_at), max(collected_at), count(*) FROM ag_db_replicas GROUP BY server
UNION ALL SELECT server, 'process_snapshots', min(collected_at), max(collected_at), count(*) FROM process_snapshots GROUP BY server
