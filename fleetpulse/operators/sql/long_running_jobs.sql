-- Jobs running longer than an hour at a poll, by their latest agent session.
WITH a AS (
  SELECT server, collected_at, job_id, start_execution_date AS started_at,
         stop_execution_date AS stopped_at
  FROM ({latest_job_activity})
)
SELECT a.server, a.collected_at, a.job_id, c.name AS job_name, started_at,
       (epoch_us(a.collected_at) - epoch_us(started_at)) / 1e6 AS running_s
FROM a LEFT JOIN job_catalog c ON c.server = a.server AND c.job_id = a.job_id
WHERE started_at IS NOT NULL AND stopped_at IS NULL
  AND (epoch_us(a.collected_at) - epoch_us(started_at)) / 1e6 > 3600
