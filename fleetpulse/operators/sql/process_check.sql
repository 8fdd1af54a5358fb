-- Engine processes per poll (exact name, case ignored), with zero counts kept.
WITH polls AS (SELECT DISTINCT server, collected_at FROM process_snapshots),
c AS (SELECT server, collected_at, count(DISTINCT pid) AS n FROM process_snapshots
      WHERE lower(name) = 'sqlservr.exe' GROUP BY ALL)
SELECT p.server, p.collected_at, 'sqlserver' AS rule, coalesce(c.n, 0) AS process_count,
       CASE WHEN coalesce(c.n, 0) NOT BETWEEN 1 AND 1 THEN 'CRITICAL' ELSE 'OK' END AS status
FROM polls p LEFT JOIN c ON c.server = p.server AND c.collected_at = p.collected_at
