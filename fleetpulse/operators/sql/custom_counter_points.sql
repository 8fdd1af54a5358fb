-- Configured counters as points: every transactions instance, and batch requests.
WITH c AS (SELECT DISTINCT * FROM os_counters)
SELECT 'sqlserver.db.transactions' AS metric, 'gauge' AS type, ts, CAST(cntr_value AS DOUBLE) AS value,
       server AS host, ['db:' || rtrim(instance_name)] AS tags
FROM c WHERE lower(rtrim(counter_name)) = 'transactions/sec'
UNION ALL
SELECT 'sqlserver.stats.batch_requests', 'gauge', ts, CAST(cntr_value AS DOUBLE), server, CAST([] AS VARCHAR[])
FROM c WHERE lower(rtrim(counter_name)) = 'batch requests/sec' AND rtrim(instance_name) = ''
