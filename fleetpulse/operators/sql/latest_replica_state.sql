-- The newest row per server, replica and database.
SELECT server, replica_id, database_id, collected_at, replica_server_name, role_desc, synchronization_state,
       synchronization_health, last_commit_time, log_send_queue_size, redo_queue_size
FROM ag_db_replicas
QUALIFY row_number() OVER (PARTITION BY server, replica_id, database_id ORDER BY collected_at DESC) = 1
