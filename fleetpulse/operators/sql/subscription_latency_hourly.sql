-- Per subscription and hour: latency, backlog and worst status.
SELECT server, publisher_db, publication, subscriber, subscriber_db, date_trunc('hour', collected_at) AS hour,
       count(DISTINCT collected_at) AS polls, avg(latency) AS avg_latency, max(latency) AS max_latency,
       max(pendingcmdcount) AS max_pending, max(status) AS worst_status
FROM repl_monitor WHERE kind = 'subscription' GROUP BY ALL
