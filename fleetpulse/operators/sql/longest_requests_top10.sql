-- Per server and day, the ten longest-running user requests.
WITH e AS ({request_episodes})
SELECT server, day, CAST(rank AS INTEGER) AS rank, session_id, request_id, start_time, max_elapsed_s, command
FROM (SELECT *, CAST(last_seen AS DATE) AS day,
             row_number() OVER (PARTITION BY server, CAST(last_seen AS DATE)
                                ORDER BY max_elapsed_s DESC, session_id, request_id, start_time) AS rank FROM e)
WHERE rank <= 10
