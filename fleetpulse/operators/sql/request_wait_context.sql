-- What its server waited for during each request of over an hour.
WITH w AS ({interval_wait_parts}),
r AS (SELECT server, session_id, request_id, start_time, last_seen, max_elapsed_s FROM ({request_episodes}) WHERE max_elapsed_s > 3600),
types AS (
  SELECT r.*, w.c, w.wait_type, w.ms FROM r LEFT JOIN w ON w.server = r.server AND w.p < r.last_seen AND w.c > r.start_time
),
sums AS (
  SELECT server, session_id, request_id, start_time, last_seen, max_elapsed_s, wait_type, sum(ms) AS ms FROM types GROUP BY ALL
)
SELECT s.server, s.session_id, s.request_id, s.start_time, s.last_seen, s.max_elapsed_s,
       (SELECT count(DISTINCT t.c) FROM types t WHERE (t.server, t.session_id, t.request_id, t.start_time) = (s.server, s.session_id, s.request_id, s.start_time)) AS intervals,
       CAST(coalesce(sum(ms), 0) AS BIGINT) AS wait_ms,
       arg_min(wait_type, (-ms, wait_type)) FILTER (WHERE ms > 0) AS top_wait_type, CAST(max(ms) FILTER (WHERE ms > 0) AS BIGINT) AS top_wait_ms
FROM sums s GROUP BY ALL
