-- First run on distributors: a 1 per non-blank error, and a 0 when there is none or
-- the newest error's text is blank.
WITH d AS (SELECT DISTINCT server FROM file_io_stats WHERE database_name = 'distribution' AND database_id > 1),
e AS (SELECT DISTINCT r.* FROM repl_errors r JOIN d ON d.server = r.server),
ones AS (SELECT * FROM e WHERE error_text IS NOT NULL AND rtrim(error_text) <> ''),
newest AS (SELECT server, time, error_text FROM e
           QUALIFY row_number() OVER (PARTITION BY server ORDER BY time DESC, id DESC) = 1),
zero AS (
  SELECT d.server, coalesce(n.time, (SELECT max(time) FROM repl_errors)) AS ts
  FROM d LEFT JOIN newest n ON n.server = d.server
  WHERE d.server NOT IN (SELECT server FROM ones) OR coalesce(rtrim(n.error_text) = '', false)
)
SELECT 'sqlserver.repl.errortext' AS metric, 'gauge' AS type, time AS ts, 1.0 AS value, server AS host,
       ['sqlserver:' || server, 'message:' || error_text] AS tags
FROM ones
UNION ALL
SELECT 'sqlserver.repl.errortext', 'gauge', ts, 0.0, server, ['sqlserver:' || server] FROM zero
