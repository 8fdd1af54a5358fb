-- Per database replica and hour: commit lag, queues and unhealthy polls.
SELECT server, replica_server_name, database_name, date_trunc('hour', collected_at) AS hour,
       count(DISTINCT collected_at) AS polls,
       max((epoch_us(collected_at) - epoch_us(last_commit_time)) / 1e6) AS max_lag_s,
       max(log_send_queue_size) AS max_send_queue, max(redo_queue_size) AS max_redo_queue,
       count(DISTINCT CASE WHEN synchronization_health <> 2 THEN collected_at END) AS unhealthy_polls
FROM ag_db_replicas GROUP BY ALL
