-- Changes of a subscription's status between its consecutive polls.
WITH s AS (
  SELECT server, publisher_db, publication, subscriber, subscriber_db, collected_at, status,
         LAG(collected_at) OVER w AS previous_at, LAG(status) OVER w AS old_status
  FROM repl_monitor WHERE kind = 'subscription'
  WINDOW w AS (PARTITION BY server, publisher_db, publication, subscriber, subscriber_db ORDER BY collected_at)
)
SELECT server, publisher_db, publication, subscriber, subscriber_db, collected_at AS changed_at, previous_at,
       old_status, status AS new_status, status >= 4 AS failed_now
FROM s WHERE previous_at IS NOT NULL AND old_status IS DISTINCT FROM status
