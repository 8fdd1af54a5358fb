-- Publication gauges and transactional-subscription gauges per publisher poll.
WITH pub AS (SELECT * FROM repl_monitor WHERE kind = 'publication'),
sub AS (SELECT * FROM repl_monitor WHERE kind = 'subscription' AND publication_type = 0),
pm AS (
  SELECT collected_at, server, publisher_db, 'status' AS name, CAST(status AS DOUBLE) AS value FROM pub
  UNION ALL SELECT collected_at, server, publisher_db, 'failed', CASE WHEN status >= 4 THEN 1 ELSE 0 END FROM pub
),
sm AS (
  SELECT collected_at, server, publisher_db, 'status' AS name, CAST(status AS DOUBLE) AS value FROM sub
  UNION ALL SELECT collected_at, server, publisher_db, 'warning', warning FROM sub
  UNION ALL SELECT collected_at, server, publisher_db, 'latency', latency FROM sub
  UNION ALL SELECT collected_at, server, publisher_db, 'pendingtran', pendingcmdcount FROM sub
  UNION ALL SELECT collected_at, server, publisher_db, 'pendingtrantime', estimatedprocesstime FROM sub
  UNION ALL SELECT collected_at, server, publisher_db, 'monitorranking', monitorranking FROM sub
  UNION ALL SELECT collected_at, server, publisher_db, 'failed', CASE WHEN status >= 4 THEN 1 ELSE 0 END FROM sub
  UNION ALL SELECT collected_at, server, publisher_db, 'error', CASE WHEN monitorranking = 60 THEN 1 ELSE 0 END FROM sub
  UNION ALL SELECT collected_at, server, publisher_db, 'warning.perf', CASE WHEN monitorranking = 56 THEN 1 ELSE 0 END FROM sub
  UNION ALL SELECT collected_at, server, publisher_db, 'warning.exp', CASE WHEN monitorranking = 52 THEN 1 ELSE 0 END FROM sub
)
SELECT 'sqlserver.repl.pub.' || name AS metric, 'gauge' AS type, collected_at AS ts, value, server AS host,
       ['database:' || concat_ws('.', server, publisher_db)] AS tags
FROM pm WHERE value IS NOT NULL
UNION ALL
SELECT 'sqlserver.repl.sub.' || name, 'gauge', collected_at, value, server,
       ['database:' || concat_ws('.', server, publisher_db)]
FROM sm WHERE value IS NOT NULL
