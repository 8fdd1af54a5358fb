-- Per distributor and hour: errors, codes, the most frequent code and blank texts.
WITH e AS (SELECT * FROM repl_errors QUALIFY row_number() OVER (PARTITION BY server, id ORDER BY id) = 1),
c AS (SELECT server, date_trunc('hour', time) AS hour, error_code, count(*) AS n FROM e GROUP BY ALL),
t AS (SELECT server, hour, error_code AS top_code FROM c
      QUALIFY row_number() OVER (PARTITION BY server, hour ORDER BY n DESC, error_code) = 1)
SELECT e.server, date_trunc('hour', time) AS hour, count(*) AS errors,
       count(DISTINCT CASE WHEN error_code <> '' THEN error_code END) AS codes, any_value(t.top_code) AS top_code,
       count(*) FILTER (WHERE error_text IS NULL OR trim(error_text) = '') AS blank_text
FROM e JOIN t ON t.server = e.server AND t.hour = date_trunc('hour', e.time)
GROUP BY e.server, date_trunc('hour', time)
