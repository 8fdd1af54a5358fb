-- User requests per poll as the session collector selects them.
SELECT server, collected_at, session_id, command, host_name AS source_host, login_name,
       database_name AS db, total_elapsed_time // 1000 AS elapsedtime_sec
FROM (SELECT DISTINCT * FROM session_requests)
WHERE session_id > 50 AND rtrim(command) <> 'BACKUP DATABASE'
