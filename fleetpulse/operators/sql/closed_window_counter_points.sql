-- Counter points of the minutes a 2-hour watermark has closed by the end of the input.
SELECT * FROM ({counter_metric_points})
WHERE ts <= (SELECT max(ts) FROM counter_samples) - INTERVAL 2 HOUR
