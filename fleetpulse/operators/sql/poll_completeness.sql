-- Polls received per source, server and day against the source's cadence, from each
-- server's first to last poll day.
WITH per_day AS (
  SELECT 'wait_stats' AS source, server, CAST(collected_at AS DATE) AS day, count(DISTINCT collected_at) AS n, 96 AS expected
  FROM wait_stats GROUP BY ALL
  UNION ALL SELECT 'file_io_stats' AS source, server, CAST(collected_at AS DATE) AS day, count(DISTINCT collected_at) AS n, 96 AS expected
  FROM file_io_stats GROUP BY ALL
  UNION ALL SELECT 'session_requests' AS source, server, CAST(collected_at AS DATE) AS day, count(DISTINCT collected_at) AS n, 144 AS expected
  FROM session_requests GROUP BY ALL
  UNION ALL SELECT 'job_activity' AS source, server, CAST(collected_at AS DATE) AS day, count(DISTINCT collected_at) AS n, 288 AS expected
  FROM job_activity GROUP BY ALL
  UNION ALL SELECT 'repl_monitor' AS source, server, CAST(collected_at AS DATE) AS day, count(DISTINCT collected_at) AS n, 96 AS expected
  FROM repl_monitor GROUP BY ALL
  UNION ALL SELECT 'ag_db_replicas' AS source, server, CAST(collected_at AS DATE) AS day, count(DISTINCT collected_at) AS n, 96 AS expected
  FROM ag_db_replicas GROUP BY ALL
  UNION ALL SELECT 'process_snapshots' AS source, server, CAST(collected_at AS DATE) AS day, count(DISTINCT collected_at) AS n, 96 AS expected
  FROM process_snapshots GROUP BY ALL
),
span AS (SELECT source, server, min(day) AS d0, max(day) AS d1, any_value(expected) AS expected FROM per_day GROUP BY ALL),
days AS (SELECT source, server, expected, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT d.source, d.server, d.day, coalesce(p.n, 0) AS polls, CAST(d.expected AS INTEGER) AS expected,
       greatest(d.expected - coalesce(p.n, 0), 0) AS missing
FROM days d LEFT JOIN per_day p ON p.source = d.source AND p.server = d.server AND p.day = d.day
