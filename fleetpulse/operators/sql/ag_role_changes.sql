-- Changes of a server's own replica role between consecutive polls.
WITH p AS (
  SELECT server, group_name, collected_at, min(coalesce(role_desc, 'DISCONNECTED')) AS role
  FROM ag_db_replicas WHERE replica_server_name = server GROUP BY ALL
),
l AS (SELECT *, LAG(collected_at) OVER w AS previous_at, LAG(role) OVER w AS old_role
      FROM p WINDOW w AS (PARTITION BY server, group_name ORDER BY collected_at))
SELECT server, group_name, collected_at AS changed_at, previous_at, old_role, role AS new_role
FROM l WHERE previous_at IS NOT NULL AND old_role <> role
