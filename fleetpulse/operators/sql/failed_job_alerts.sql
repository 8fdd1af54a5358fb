-- Each failed job run once, with its job name.
SELECT DISTINCT r.server, r.instance_id, r.job_id, c.name AS job_name,
       make_timestamptz(run_date // 10000, run_date // 100 % 100, run_date % 100,
                        run_time // 10000, run_time // 100 % 100, run_time % 100, 'UTC') AS failed_at,
       r.message
FROM job_runs r LEFT JOIN job_catalog c ON c.server = r.server AND c.job_id = r.job_id
WHERE r.step_id = 0 AND r.run_status = 0
