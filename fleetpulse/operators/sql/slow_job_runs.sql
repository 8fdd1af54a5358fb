-- Job runs of at least three times the median of their job's successful runs in the 30 days before.
WITH runs AS (
  SELECT DISTINCT server, instance_id, job_id, run_status,
         make_timestamptz(run_date // 10000, run_date // 100 % 100, run_date % 100,
                          run_time // 10000, run_time // 100 % 100, run_time % 100, 'UTC') AS start_ts,
         CAST(run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100 AS BIGINT) AS duration_s
  FROM job_runs WHERE step_id = 0
),
judged AS (
  SELECT r.server, r.instance_id, r.job_id, r.start_ts, r.duration_s, r.run_status, count(*) AS baseline_runs, median(b.duration_s) AS median_s
  FROM runs r JOIN runs b ON b.server = r.server AND b.job_id = r.job_id AND b.run_status = 1
                         AND b.start_ts < r.start_ts AND b.start_ts >= r.start_ts - INTERVAL 720 HOURS
  GROUP BY ALL
)
SELECT j.server, j.instance_id, j.job_id, c.name AS job_name, j.start_ts, j.duration_s, j.run_status,
       j.baseline_runs, j.median_s, j.duration_s / j.median_s AS ratio
FROM judged j LEFT JOIN job_catalog c ON c.server = j.server AND c.job_id = j.job_id
WHERE j.baseline_runs >= 5 AND j.median_s > 0 AND j.duration_s >= 3 * j.median_s
