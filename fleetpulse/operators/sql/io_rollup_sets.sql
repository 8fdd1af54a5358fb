-- Daily I/O totals per server and database, per server and fleet-wide.
WITH i AS ({file_latency_intervals}),
v AS (SELECT CAST(collected_at AS DATE) AS day, server, database_id, d_reads + d_writes AS ops,
             d_read_stall_ms + d_write_stall_ms AS stall FROM i WHERE d_reads IS NOT NULL)
SELECT CASE grouping(server, database_id) WHEN 0 THEN 'database' WHEN 1 THEN 'server' ELSE 'fleet' END AS level,
       day, server, database_id, CAST(sum(ops) AS BIGINT) AS ops, CAST(sum(stall) AS BIGINT) AS stall_ms
FROM v GROUP BY GROUPING SETS ((day, server, database_id), (day, server), (day))
