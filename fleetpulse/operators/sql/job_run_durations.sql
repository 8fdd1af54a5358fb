-- One row per job run (outcome step) with decoded start, duration and outcome.
WITH runs AS (
  SELECT * FROM job_runs WHERE step_id = 0
  QUALIFY row_number() OVER (PARTITION BY server, instance_id ORDER BY instance_id) = 1
)
SELECT r.server, r.instance_id, r.job_id, c.name AS job_name,
       make_timestamptz(run_date // 10000, run_date // 100 % 100, run_date % 100,
                        run_time // 10000, run_time // 100 % 100, run_time % 100, 'UTC') AS start_ts,
       CAST(run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100 AS BIGINT) AS duration_s,
       r.run_status,
       CASE r.run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succesful' WHEN 3 THEN 'Cancelled'
                         WHEN 4 THEN 'In Progress' END AS status
FROM runs r LEFT JOIN job_catalog c ON c.server = r.server AND c.job_id = r.job_id
