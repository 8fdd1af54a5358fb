-- Each job-step run and each replication error once.
SELECT DISTINCT 'job_run' AS source, server, instance_id AS record_id,
       make_timestamptz(run_date // 10000, run_date // 100 % 100, run_date % 100,
                        run_time // 10000, run_time // 100 % 100, run_time % 100, 'UTC') AS event_time
FROM job_runs
UNION
SELECT DISTINCT 'repl_error', server, id, time FROM repl_errors
