-- Current disk queue length per disk and second, named by drive letter.
WITH s AS (
  SELECT DISTINCT * FROM counter_samples
  WHERE cooked_value::VARCHAR NOT IN ('nan', '-nan') AND instance_name IS NOT NULL
    AND lower(path) LIKE '%\physicaldisk(%)\current disk queue length'
)
SELECT 'SQLServer.FileIO.CurrentDiskQueueLength' AS metric, 'gauge' AS type,
       date_trunc('second', ts) AS ts, avg(cooked_value) AS value, server AS host,
       ['instance:' || CASE WHEN instance_name LIKE '\_%' ESCAPE '\' THEN 'Total'
                            ELSE upper(left(regexp_replace(instance_name, '^[0-9]+ ', ''), 1)) END,
        'hostname:' || server, 'team:'] AS tags
FROM s
GROUP BY server, instance_name, date_trunc('second', ts)
