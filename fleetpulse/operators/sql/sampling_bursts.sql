-- Sampling bursts: stretches of a server's samples without a gap over 10 seconds.
WITH t AS (SELECT server, ts, count(*) AS n FROM counter_samples GROUP BY server, ts),
g AS (
  SELECT *, epoch_us(ts) - epoch_us(LAG(ts) OVER (PARTITION BY server ORDER BY ts)) AS gap_us FROM t
),
s AS (
  SELECT *, sum(CASE WHEN gap_us IS NULL OR gap_us > 10000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY server ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM g
)
SELECT server, min(ts) AS burst_start, max(ts) AS burst_end,
       count(DISTINCT date_trunc('second', ts)) AS seconds, sum(n) AS samples,
       max(CASE WHEN gap_us > 10000000 THEN gap_us END) / 1e6 AS gap_before_s
FROM s GROUP BY server, burst
