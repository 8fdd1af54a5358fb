-- Distinct replication error messages across the fleet.
WITH e AS (SELECT * FROM repl_errors QUALIFY row_number() OVER (PARTITION BY server, id ORDER BY id) = 1),
m AS (SELECT *, lower(trim(regexp_replace(error_text, '\s+', ' ', 'g'))) AS message FROM e)
SELECT message, count(*) AS occurrences, count(DISTINCT server) AS servers, min(time) AS first_seen,
       max(time) AS last_seen
FROM m WHERE message IS NOT NULL AND message <> '' GROUP BY message
