-- Own-replica gauges per poll and per-database replica gauges.
WITH own AS (SELECT * FROM ag_db_replicas WHERE replica_server_name = server),
r AS (SELECT DISTINCT server, collected_at, replica_id, operational_state, replica_sync_health, connected_state FROM own),
rm AS (
  SELECT collected_at, server, 'operstate' AS name, CASE WHEN operational_state = 2 THEN 1.0 ELSE 0.0 END AS value FROM r
  UNION ALL SELECT collected_at, server, 'sync_health', replica_sync_health FROM r
  UNION ALL SELECT collected_at, server, 'connected_state', connected_state FROM r
),
dm AS (
  SELECT collected_at, server, replica_server_name, database_name, 'last_commit_time' AS name,
         round_even((epoch_us(collected_at) - epoch_us(last_commit_time)) / 1e6, 0) AS value FROM own
  UNION ALL SELECT collected_at, server, replica_server_name, database_name, 'db_synchronization_state', synchronization_state FROM own
  UNION ALL SELECT collected_at, server, replica_server_name, database_name, 'db_synchronization_health', synchronization_health FROM own
  UNION ALL SELECT collected_at, server, replica_server_name, database_name, 'database_state', database_state FROM own
)
SELECT 'sqlserver.hadr.' || name AS metric, 'gauge' AS type, collected_at AS ts, CAST(value AS DOUBLE) AS value,
       server AS host, CAST([] AS VARCHAR[]) AS tags
FROM rm WHERE value IS NOT NULL
UNION ALL
SELECT 'sqlserver.hadr.' || name, 'gauge', collected_at, CAST(value AS DOUBLE), server,
       ['database:' || concat_ws('.', replica_server_name, database_name)]
FROM dm WHERE value IS NOT NULL
