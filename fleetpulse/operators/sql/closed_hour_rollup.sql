-- The hourly rollup of the hours a 13-hour watermark has closed by the end of the input.
SELECT * FROM ({counter_hourly_rollup})
WHERE hour + INTERVAL 1 HOUR <= (SELECT max(ts) FROM counter_samples) - INTERVAL 13 HOUR
