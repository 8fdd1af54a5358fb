-- Per poll and job, the activity row of the largest agent session.
SELECT * FROM (SELECT DISTINCT * FROM job_activity)
QUALIFY row_number() OVER (PARTITION BY server, collected_at, job_id ORDER BY session_id DESC) = 1
