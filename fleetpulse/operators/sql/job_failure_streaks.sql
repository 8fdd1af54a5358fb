-- Runs of at least two consecutive failed outcomes per job.
WITH r AS ({job_run_durations}),
o AS (
  SELECT server, job_id, start_ts, instance_id, run_status,
         sum(CASE WHEN run_status <> 0 THEN 1 ELSE 0 END) OVER w AS grp,
         LEAD(run_status) OVER v AS next_status, LEAD(start_ts) OVER v AS next_ts
  FROM r
  WINDOW w AS (PARTITION BY server, job_id ORDER BY start_ts, instance_id ROWS UNBOUNDED PRECEDING),
         v AS (PARTITION BY server, job_id ORDER BY start_ts, instance_id)
)
SELECT server, job_id, min(start_ts) AS first_failure, max(start_ts) AS last_failure,
       count(*) AS failures,
       coalesce(arg_max(next_status, (start_ts, instance_id)) = 1, false) AS ended_by_success
FROM o WHERE run_status = 0 GROUP BY server, job_id, grp HAVING count(*) >= 2
