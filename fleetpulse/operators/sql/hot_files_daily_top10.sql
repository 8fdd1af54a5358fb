-- Each day, the ten files with the highest read latency over the day's I/O.
WITH i AS ({file_latency_intervals}),
d AS (
  SELECT CAST(collected_at AS DATE) AS day, server, database_id, file_id, sum(d_reads) AS reads,
         sum(d_read_stall_ms) / sum(d_reads) AS read_latency_ms
  FROM i WHERE d_reads IS NOT NULL GROUP BY ALL HAVING sum(d_reads) >= 1000
)
SELECT day, CAST(rank AS INTEGER) AS rank, server, database_id, file_id, CAST(reads AS BIGINT) AS reads,
       read_latency_ms
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY read_latency_ms DESC, server, database_id,
                                   file_id) AS rank FROM d)
WHERE rank <= 10
