-- The per-poll top-waits table with exact half-up rounding.
WITH kept AS ({top_wait_rows})
SELECT server, collected_at, wait_type, CAST(rn AS INTEGER) AS rank,
       CAST(((2 * wait_time_ms * 100 + 1000) // 2000) / 100.0 AS DECIMAL(16,2)) AS wait_s,
       CAST(((2 * (wait_time_ms - signal_wait_time_ms) * 100 + 1000) // 2000) / 100.0 AS DECIMAL(16,2)) AS resource_s,
       CAST(((2 * signal_wait_time_ms * 100 + 1000) // 2000) / 100.0 AS DECIMAL(16,2)) AS signal_s,
       waiting_tasks_count AS wait_count,
       CAST(((2 * 100 * wait_time_ms * 100 + total) // (2 * total)) / 100.0 AS DECIMAL(5,2)) AS percentage,
       CAST(((2 * wait_time_ms * 10000 + 1000 * waiting_tasks_count) // (2000 * waiting_tasks_count)) / 10000.0 AS DECIMAL(16,4)) AS avg_wait_s,
       CAST(((2 * (wait_time_ms - signal_wait_time_ms) * 10000 + 1000 * waiting_tasks_count) // (2000 * waiting_tasks_count)) / 10000.0 AS DECIMAL(16,4)) AS avg_res_s,
       CAST(((2 * signal_wait_time_ms * 10000 + 1000 * waiting_tasks_count) // (2000 * waiting_tasks_count)) / 10000.0 AS DECIMAL(16,4)) AS avg_sig_s
FROM kept
