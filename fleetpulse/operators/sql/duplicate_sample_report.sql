-- Per server and day: rows, distinct rows and extra copies landed.
SELECT server, CAST(ts AS DATE) AS day, sum(n) AS total_rows, count(*) AS distinct_rows,
       sum(n) - count(*) AS extra_copies
FROM (SELECT server, ts, path, instance_name, cooked_value::VARCHAR AS v, landed_at, count(*) AS n
      FROM counter_samples GROUP BY ALL)
GROUP BY ALL
