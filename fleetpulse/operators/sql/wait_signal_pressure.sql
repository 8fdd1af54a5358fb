-- Per server and hour, the share of accrued wait that was signal wait.
WITH d AS ({wait_interval_deltas})
SELECT server, date_trunc('hour', collected_at) AS hour, CAST(sum(d_wait_ms) AS BIGINT) AS wait_ms,
       CAST(sum(d_signal_ms) AS BIGINT) AS signal_ms,
       CASE WHEN sum(d_wait_ms) = 0 THEN NULL ELSE 100.0 * sum(d_signal_ms) / sum(d_wait_ms) END AS signal_pct
FROM d WHERE d_wait_ms IS NOT NULL AND wait_type NOT IN ({benign_wait_types})
GROUP BY ALL
