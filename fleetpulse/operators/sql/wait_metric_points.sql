-- Resource-wait and CPU-wait points of the wait types within each poll's 95% cut.
WITH kept AS ({top_wait_rows})
SELECT 'sqlserver.waits.resourcewait' AS metric, 'gauge' AS type, collected_at AS ts,
       ((2 * (wait_time_ms - signal_wait_time_ms) * 10000 + 1000 * waiting_tasks_count)
         // (2000 * waiting_tasks_count)) / 10000.0 AS value,
       server AS host, ['sqlserver:' || server, 'WaitType:' || wait_type] AS tags
FROM kept
UNION ALL
SELECT 'sqlserver.waits.cpuwait', 'gauge', collected_at,
       ((2 * signal_wait_time_ms * 10000 + 1000 * waiting_tasks_count)
         // (2000 * waiting_tasks_count)) / 10000.0,
       server, ['sqlserver:' || server, 'WaitType:' || wait_type]
FROM kept
