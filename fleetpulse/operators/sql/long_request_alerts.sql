-- One alert per user request, at its first sighting above an hour of elapsed time.
SELECT server, session_id, request_id, start_time, collected_at AS alert_at,
       total_elapsed_time / 1000.0 AS elapsed_s, command, login_name
FROM (SELECT DISTINCT * FROM session_requests WHERE session_id > 50 AND total_elapsed_time / 1000.0 > 3600)
QUALIFY row_number() OVER (PARTITION BY server, session_id, request_id, start_time ORDER BY collected_at) = 1
