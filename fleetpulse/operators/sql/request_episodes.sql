-- Each request stitched across the polls that saw it.
WITH r AS (SELECT DISTINCT * FROM session_requests WHERE session_id > 50)
SELECT server, session_id, request_id, start_time, min(collected_at) AS first_seen,
       max(collected_at) AS last_seen, count(DISTINCT collected_at) AS polls,
       max(total_elapsed_time) / 1000.0 AS max_elapsed_s,
       arg_max(command, collected_at) AS command, arg_max(login_name, collected_at) AS login_name,
       rtrim(arg_max(host_name, collected_at)) AS host_name
FROM r GROUP BY server, session_id, request_id, start_time
