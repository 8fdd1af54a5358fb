-- Log-reader and distribution jobs: the activity at each job's latest requested run
-- per poll (joined back to the group maximum), 1 when it has a stop time.
WITH a AS (
  SELECT a.*, c.name AS job_name, c.category_name FROM (SELECT DISTINCT * FROM job_activity) a
  JOIN job_catalog c ON c.server = a.server AND c.job_id = a.job_id
  WHERE c.category_name IN ('REPL-LogReader', 'REPL-Distribution')
),
m AS (
  SELECT server, collected_at, job_id, max(run_requested_date) AS max_req, any_value(job_name) AS job_name,
         any_value(category_name) AS category_name
  FROM a GROUP BY server, collected_at, job_id
),
rows AS (
  SELECT m.server, m.collected_at, m.job_id, m.job_name, m.category_name,
         a.stop_execution_date AS stop_at, a.run_requested_date AS req_at
  FROM m LEFT JOIN a ON a.server = m.server AND a.collected_at = m.collected_at
                    AND a.job_id = m.job_id AND a.run_requested_date = m.max_req
)
SELECT 'sqlserver.repl.job_stop' AS metric, 'gauge' AS type, collected_at AS ts,
       CASE WHEN stop_at IS NOT NULL THEN 1.0 ELSE 0.0 END AS value, server AS host,
       ['role:', 'app:', 'recent_job_stop:' || CASE WHEN stop_at IS NOT NULL THEN '1' ELSE '0' END,
        'job_name:' || job_name, 'category:' || category_name,
        'stop_execution_date:' || coalesce(strftime(stop_at, '%Y-%m-%d %H:%M:%S'), ''),
        'run_requested_date:' || coalesce(strftime(req_at, '%Y-%m-%d %H:%M:%S'), '')] AS tags,
       job_id
FROM rows
