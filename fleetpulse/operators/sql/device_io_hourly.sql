-- Per server, drive letter and hour: I/O volume and average stall per operation.
WITH i AS ({file_latency_intervals})
SELECT server, upper(left(physical_name, 1)) AS device, date_trunc('hour', collected_at) AS hour,
       CAST(sum(d_reads + d_writes) AS BIGINT) AS ops,
       CAST(sum(d_read_stall_ms + d_write_stall_ms) AS BIGINT) AS stall_ms,
       CASE WHEN sum(d_reads + d_writes) = 0 THEN NULL
            ELSE sum(d_read_stall_ms + d_write_stall_ms) / sum(d_reads + d_writes) END AS avg_stall_ms
FROM i WHERE d_reads IS NOT NULL AND physical_name IS NOT NULL GROUP BY ALL
