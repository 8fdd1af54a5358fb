-- The straight line through each volume's free space, and the days until it reaches zero.
WITH polls AS (
  SELECT server, device, collected_at, min(free_bytes) AS free_bytes
  FROM disk_volumes WHERE free_bytes IS NOT NULL GROUP BY ALL
),
lines AS (
  SELECT server, device, count(*) AS polls, max(collected_at) AS last_seen, arg_max(free_bytes, collected_at) AS last_free_bytes,
         regr_slope(free_bytes, epoch_us(collected_at) / 86400e6) AS slope_bytes_per_day
  FROM polls GROUP BY ALL HAVING count(*) > 1
)
SELECT *, CASE WHEN slope_bytes_per_day < -1 THEN last_free_bytes / -slope_bytes_per_day END AS days_left FROM lines
