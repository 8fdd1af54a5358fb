-- Latency of the I/O each file did between its consecutive polls.
WITH f AS ({file_polls}),
p AS (
  SELECT *, LAG(collected_at) OVER w AS previous_at,
         num_of_reads - LAG(num_of_reads) OVER w AS dr, num_of_writes - LAG(num_of_writes) OVER w AS dw,
         io_stall_read_ms - LAG(io_stall_read_ms) OVER w AS dsr,
         io_stall_write_ms - LAG(io_stall_write_ms) OVER w AS dsw
  FROM f WINDOW w AS (PARTITION BY server, database_id, file_id, physical_name ORDER BY collected_at)
),
q AS (
  SELECT *, (dr < 0 OR dw < 0 OR dsr < 0 OR dsw < 0) AS restart FROM p WHERE previous_at IS NOT NULL
)
SELECT server, database_id, file_id, collected_at, previous_at, database_name, physical_name,
       CASE WHEN restart THEN NULL ELSE dr END AS d_reads,
       CASE WHEN restart THEN NULL ELSE dw END AS d_writes,
       CASE WHEN restart THEN NULL ELSE dsr END AS d_read_stall_ms,
       CASE WHEN restart THEN NULL ELSE dsw END AS d_write_stall_ms,
       CASE WHEN restart OR dr = 0 THEN NULL ELSE dsr / dr END AS read_latency_ms,
       CASE WHEN restart OR dw = 0 THEN NULL ELSE dsw / dw END AS write_latency_ms
FROM q
