-- Twelve file I/O gauges per file and poll, one insert per measure.
WITH f AS (
  SELECT DISTINCT * FROM file_io_stats
  WHERE NOT (physical_name IS NULL AND type_desc IS NULL AND size_pages IS NULL)
),
m AS (
  SELECT server, collected_at,
         ['sqlserver:' || server, 'device:' || coalesce(left(physical_name, 1), ''),
          'file_type:' || coalesce(type_desc, ''), 'database:' || coalesce(database_name, ''),
          'file:' || coalesce(CASE WHEN strpos(physical_name, '\') = 0 THEN physical_name
                                   ELSE split_part(physical_name, '\', -1) END, '')] AS tags,
         ((2 * io_stall_read_ms * 10 + (1 + num_of_reads)) // (2 * (1 + num_of_reads))) / 10.0 AS avg_read,
         ((2 * io_stall_write_ms * 10 + (1 + num_of_writes)) // (2 * (1 + num_of_writes))) / 10.0 AS avg_write,
         ((2 * (io_stall_read_ms + io_stall_write_ms) * 10 + (1 + num_of_reads + num_of_writes))
            // (2 * (1 + num_of_reads + num_of_writes))) / 10.0 AS avg_io,
         ((2 * size_pages * 100 + 128) // 256) / 100.0 AS size_mb,
         io_stall_read_ms, num_of_reads, io_stall_write_ms, num_of_writes,
         io_stall_read_ms + io_stall_write_ms AS io_stalls, num_of_reads + num_of_writes AS total_io,
         io_stall_queued_read_ms, io_stall_queued_write_ms
  FROM f
)
SELECT 'sqlserver.fileio.' || name AS metric, 'gauge' AS type, collected_at AS ts,
       CAST(value AS DOUBLE) AS value, server AS host, tags
FROM m UNPIVOT (value FOR name IN (
  avg_read AS 'avg_read_stall_ms', avg_write AS 'avg_write_stall_ms', avg_io AS 'avg_io_stall_ms',
  size_mb AS 'File_Size_MB', io_stall_read_ms, num_of_reads, io_stall_write_ms, num_of_writes,
  io_stalls, total_io, io_stall_queued_read_ms AS 'Resource_Governor_Total_Read_IO_Latency_ms',
  io_stall_queued_write_ms AS 'Resource_Governor_Total_Write_IO_Latency_ms'))
WHERE value IS NOT NULL
