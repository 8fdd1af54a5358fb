-- Polls at which a scheduled run time passed without a new requested run.
WITH a AS (
  SELECT server, collected_at, job_id, next_scheduled_run_date AS nxt, run_requested_date AS req
  FROM ({latest_job_activity})
),
p AS (
  SELECT *, LAG(nxt) OVER w AS p_nxt, LAG(req) OVER w AS p_req, LAG(collected_at) OVER w AS p_at
  FROM a WINDOW w AS (PARTITION BY server, job_id ORDER BY collected_at)
)
SELECT server, job_id, collected_at, p_nxt AS scheduled_for FROM p
WHERE p_at IS NOT NULL AND p_nxt IS NOT NULL AND p_nxt <= collected_at
  AND (req IS NULL OR (p_req IS NOT NULL AND req <= p_req))
