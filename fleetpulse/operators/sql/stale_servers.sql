-- Servers whose newest sample is more than six hours older than the newest in the table.
WITH a AS (SELECT max(ts) AS as_of FROM counter_samples),
l AS (SELECT server, max(ts) AS last_ts FROM counter_samples, a WHERE ts <= as_of GROUP BY server)
SELECT server, last_ts, (epoch_us(as_of) - epoch_us(last_ts)) / 1e6 AS age_s
FROM l, a WHERE (epoch_us(as_of) - epoch_us(last_ts)) / 1e6 > 6 * 3600
