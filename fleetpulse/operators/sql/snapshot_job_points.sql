-- Snapshot jobs: 1 when the latest agent session started the job and has not stopped it.
WITH a AS ({latest_job_activity})
SELECT 'sqlserver.REPL_Snapshot_Started' AS metric, 'gauge' AS type, a.collected_at AS ts,
       CASE WHEN start_execution_date IS NOT NULL AND stop_execution_date IS NULL THEN 1.0 ELSE 0.0 END AS value,
       a.server AS host,
       ['recent_job_start:' || CASE WHEN start_execution_date IS NOT NULL AND stop_execution_date IS NULL
                                    THEN '1' ELSE '0' END, 'name:' || c.name] AS tags,
       a.job_id
FROM a JOIN job_catalog c ON c.server = a.server AND c.job_id = a.job_id
WHERE c.category_name = 'REPL-Snapshot'
