-- Replication monitor rows as archived: empty strings stored as NULL, with the poll's date.
SELECT server, collected_at, nullif(kind, '') AS kind, nullif(publisher_db, '') AS publisher_db,
       nullif(publication, '') AS publication, publication_type, nullif(subscriber, '') AS subscriber,
       nullif(subscriber_db, '') AS subscriber_db, subtype, status, warning, latency, monitorranking,
       last_distsync, pendingcmdcount, estimatedprocesstime, CAST(collected_at AS DATE) AS created_date
FROM repl_monitor
