-- Runs of consecutive polls with an unhealthy database on the server's own replica.
WITH p AS (
  SELECT server, group_name, database_name, collected_at, min(synchronization_health) AS health
  FROM ag_db_replicas WHERE replica_server_name = server
  GROUP BY server, group_name, database_name, collected_at
),
q AS (
  SELECT *, sum(CASE WHEN health = 2 THEN 1 ELSE 0 END) OVER w AS grp,
         LEAD(collected_at) OVER (PARTITION BY server, group_name, database_name ORDER BY collected_at) AS next_at
  FROM p WINDOW w AS (PARTITION BY server, group_name, database_name ORDER BY collected_at
                      ROWS UNBOUNDED PRECEDING)
)
SELECT server, group_name, database_name, min(collected_at) AS from_ts, max(collected_at) AS to_ts,
       count(*) AS polls, min(health) AS worst_health, arg_max(next_at, collected_at) AS recovered_at
FROM q WHERE health <> 2 GROUP BY server, group_name, database_name, grp
