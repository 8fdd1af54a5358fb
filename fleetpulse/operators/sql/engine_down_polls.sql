-- Stretches of consecutive process polls without the database engine.
WITH p AS (
  SELECT server, collected_at, bool_or(lower(name) = 'sqlservr.exe') AS up
  FROM process_snapshots GROUP BY server, collected_at
),
q AS (
  SELECT *, sum(CASE WHEN up THEN 1 ELSE 0 END) OVER (PARTITION BY server ORDER BY collected_at
                                                      ROWS UNBOUNDED PRECEDING) AS grp,
         LEAD(collected_at) OVER (PARTITION BY server ORDER BY collected_at) AS next_at
  FROM p
)
SELECT server, min(collected_at) AS down_from, max(collected_at) AS down_to, count(*) AS polls,
       arg_max(next_at, collected_at) AS back_at
FROM q WHERE NOT up GROUP BY server, grp
