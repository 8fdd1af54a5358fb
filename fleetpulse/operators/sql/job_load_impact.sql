-- Wait per second of each job's server while the job runs, and in its other intervals.
WITH i AS (SELECT server, p, c, coalesce(sum(ms), 0) AS ms, epoch(c) - epoch(p) AS s FROM ({interval_wait_parts}) GROUP BY ALL),
runs AS (
  SELECT DISTINCT server, job_id,
         make_timestamptz(run_date // 10000, run_date // 100 % 100, run_date % 100,
                          run_time // 10000, run_time // 100 % 100, run_time % 100, 'UTC') AS a,
         a + to_seconds(run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100) AS z
  FROM job_runs WHERE step_id = 0
),
busy AS (SELECT DISTINCT i.*, r.job_id FROM i JOIN runs r ON r.server = i.server AND r.a < i.c AND r.z > i.p),
jobs AS (SELECT server, job_id, count(*) AS n, sum(ms) AS ms, sum(s) AS s FROM busy GROUP BY ALL),
whole AS (SELECT server, count(*) AS n, sum(ms) AS ms, sum(s) AS s FROM i GROUP BY ALL)
SELECT j.server, j.job_id, k.name AS job_name, j.n AS busy_intervals, j.ms / j.s AS busy_ms_per_s,
       CASE WHEN w.n > j.n THEN (w.ms - j.ms) / (w.s - j.s) END AS idle_ms_per_s
FROM jobs j JOIN whole w ON w.server = j.server LEFT JOIN job_catalog k ON k.server = j.server AND k.job_id = j.job_id
