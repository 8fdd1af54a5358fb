-- The procedure's whole result: file I/O, top-wait and replication-error points.
SELECT * FROM ({file_io_metric_points})
UNION ALL SELECT * FROM ({wait_metric_points})
UNION ALL SELECT * FROM ({replication_error_points})
