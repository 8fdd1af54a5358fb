-- One row per file and poll; rows without a physical name take the one their ids and database bear.
WITH named AS (SELECT DISTINCT server, database_id, file_id, database_name, physical_name
               FROM file_io_stats WHERE physical_name IS NOT NULL),
by_database AS (SELECT server, database_id, file_id, database_name, min(physical_name) AS name,
                       count(DISTINCT physical_name) AS names FROM named GROUP BY ALL),
by_ids AS (SELECT server, database_id, file_id, min(physical_name) AS name,
                  count(DISTINCT physical_name) AS names FROM named GROUP BY ALL),
f AS (
  SELECT s.* EXCLUDE (physical_name),
         coalesce(s.physical_name, CASE WHEN s.database_name IS NULL THEN i.name ELSE d.name END) AS physical_name
  FROM file_io_stats s
  LEFT JOIN by_database d USING (server, database_id, file_id, database_name)
  LEFT JOIN by_ids i ON s.server = i.server AND s.database_id = i.database_id AND s.file_id = i.file_id
  WHERE s.physical_name IS NOT NULL
     OR coalesce(CASE WHEN s.database_name IS NULL THEN i.names ELSE d.names END, 0) < 2
)
SELECT server, database_id, file_id, physical_name, collected_at, max(database_name) AS database_name,
       max(type_desc) AS type_desc, max(num_of_reads) AS num_of_reads, max(num_of_writes) AS num_of_writes,
       max(io_stall_read_ms) AS io_stall_read_ms, max(io_stall_write_ms) AS io_stall_write_ms
FROM f GROUP BY server, database_id, file_id, physical_name, collected_at
