-- Wait points with the default deployment tags appended: the static pairs, then the
-- parts of the tag string, each once ('env:prod' appears in both).
SELECT metric, type, ts, value, host,
       list_concat(tags, ['env:prod', 'team:dba', 'product:fleet', 'dc:euw']) AS tags
FROM ({wait_metric_points})
