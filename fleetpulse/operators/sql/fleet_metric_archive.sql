-- The points of five metric jobs in one table, with the job's name and the day.
WITH u AS (
  SELECT 'wait_metrics_job' AS source, * FROM ({wait_metric_points})
  UNION ALL SELECT 'file_io_metrics_job', * FROM ({file_io_metric_points})
  UNION ALL SELECT 'transaction_deviation_job', * FROM ({transaction_deviation_points})
  UNION ALL SELECT 'replication_status_job', * FROM ({replication_status_points})
  UNION ALL SELECT 'availability_group_job', * FROM ({availability_points})
)
SELECT *, CAST(ts AS DATE) AS day FROM u
