-- Per server and day: samples landed more than five minutes late.
SELECT server, CAST(ts AS DATE) AS day, count(*) AS samples,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(ts)) / 1e6 > 300) AS late,
       max((epoch_us(landed_at) - epoch_us(ts)) / 1e6) AS max_delay_s,
       100.0 * count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(ts)) / 1e6 > 300) / count(*) AS late_pct
FROM counter_samples GROUP BY ALL
