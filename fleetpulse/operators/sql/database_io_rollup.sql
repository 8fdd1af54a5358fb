-- Per server, database and poll interval: data and log file I/O.
WITH i AS ({file_latency_intervals}),
t AS ({file_polls}),
v AS (
  SELECT i.*, coalesce(t.type_desc = 'LOG', false) AS is_log, d_read_stall_ms + d_write_stall_ms AS stall
  FROM i JOIN t ON i.server = t.server AND i.database_id = t.database_id AND i.file_id = t.file_id
               AND i.collected_at = t.collected_at AND i.physical_name IS NOT DISTINCT FROM t.physical_name
  WHERE d_reads IS NOT NULL
)
SELECT server, database_id, collected_at,
       CAST(sum(CASE WHEN NOT is_log THEN d_reads ELSE 0 END) AS BIGINT) AS data_reads,
       CAST(sum(CASE WHEN NOT is_log THEN d_writes ELSE 0 END) AS BIGINT) AS data_writes,
       CAST(sum(CASE WHEN NOT is_log THEN stall ELSE 0 END) AS BIGINT) AS data_stall_ms,
       CAST(sum(CASE WHEN is_log THEN d_writes ELSE 0 END) AS BIGINT) AS log_writes,
       CAST(sum(CASE WHEN is_log THEN stall ELSE 0 END) AS BIGINT) AS log_stall_ms,
       count(*) AS files
FROM v GROUP BY server, database_id, collected_at
