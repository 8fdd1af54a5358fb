-- Per job and day: runs, failures, failure rate and the longest run.
WITH r AS ({job_run_durations})
SELECT server, job_id, max(job_name) AS job_name, CAST(start_ts AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE run_status = 0) AS failed,
       100.0 * count(*) FILTER (WHERE run_status = 0) / count(*) AS failure_pct, max(duration_s) AS max_duration_s
FROM r GROUP BY server, job_id, CAST(start_ts AS DATE)
