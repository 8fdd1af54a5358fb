-- Per file and day: allocated size at the first and last poll, and the growth.
WITH f AS (SELECT server, database_id, file_id, physical_name, collected_at, max(size_pages) AS size_pages
           FROM file_io_stats WHERE size_pages IS NOT NULL GROUP BY ALL)
SELECT server, database_id, file_id, physical_name, CAST(collected_at AS DATE) AS day,
       arg_min(size_pages, collected_at) / 128.0 AS first_mb, arg_max(size_pages, collected_at) / 128.0 AS last_mb,
       (arg_max(size_pages, collected_at) - arg_min(size_pages, collected_at)) / 128.0 AS growth_mb
FROM f GROUP BY ALL
