-- Status gauges of job-step history since one month before 2026-02-15.
WITH r AS (SELECT * FROM job_runs QUALIFY row_number() OVER (PARTITION BY server, instance_id ORDER BY instance_id) = 1),
h AS (SELECT r.*, c.name AS jobname, c.description, c.category_name, c.category_id
      FROM r JOIN job_catalog c ON c.server = r.server AND c.job_id = r.job_id WHERE r.run_date >= 20260115)
SELECT 'sqlserver.job.status' AS metric, 'gauge' AS type, TIMESTAMPTZ '2026-02-15 00:00:00+00' AS ts,
       CAST(run_status AS DOUBLE) AS value, server AS host,
       ['sqlserver:' || server, 'jobName:' || coalesce(jobname, ''), 'jobDescrip:' || coalesce(description, ''),
        'jobId:' || job_id, 'step_id:' || step_id, 'step_name:' || coalesce(step_name, ''),
        'sqlmessageid:' || sql_message_id, 'run_duration:' || run_duration, 'run_time:' || run_time,
        'run_status:' || run_status,
        'run_status_descrip:' || coalesce(CASE run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succesful'
                                  WHEN 3 THEN 'Cancelled' WHEN 4 THEN 'In Progress' END, ''),
        'run_date:' || run_date, 'jobcategory:' || coalesce(category_name, ''), 'categoryid:' || category_id] AS tags,
       instance_id
FROM h
