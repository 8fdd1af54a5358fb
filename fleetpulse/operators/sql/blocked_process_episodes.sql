-- Stretches of seconds with blocked processes (at most 10 seconds apart).
WITH s AS (
  SELECT server, date_trunc('second', ts) AS ts, max(cooked_value) AS v FROM counter_samples
  WHERE cooked_value::VARCHAR NOT IN ('nan', '-nan')
    AND regexp_replace(regexp_extract(lower(path), '^\\\\[^\\]*\\(.*)\\[^\\]*$', 1), '\(.*\)$', '') = 'sqlserver:general statistics'
    AND split_part(lower(path), '\', -1) = 'processes blocked'
  GROUP BY ALL
),
g AS (
  SELECT *, epoch_us(ts) - epoch_us(LAG(ts) OVER w) AS gap_us, LAG(v) OVER w AS pv
  FROM s WINDOW w AS (PARTITION BY server ORDER BY ts)
),
k AS (
  SELECT *, sum(CASE WHEN pv IS NULL OR pv < 1 OR gap_us > 10000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY server ORDER BY ts ROWS UNBOUNDED PRECEDING) AS grp
  FROM g WHERE v >= 1
)
SELECT server, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS seconds, max(v) AS peak
FROM k GROUP BY server, grp
