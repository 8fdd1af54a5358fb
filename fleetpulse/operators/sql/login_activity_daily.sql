-- Per server, day and login (case and surrounding spaces ignored): requests, elapsed and hosts.
WITH e AS ({request_episodes})
SELECT server, CAST(last_seen AS DATE) AS day, lower(trim(login_name)) AS login, count(*) AS requests,
       sum(max_elapsed_s) AS total_elapsed_s, count(DISTINCT lower(trim(host_name))) AS hosts
FROM e WHERE login_name IS NOT NULL GROUP BY ALL
