WITH v AS (SELECT CAST(floor(epoch(processed_date - created_date) / 86400) AS BIGINT) + 1 AS x FROM ledger WHERE processed_date IS NOT NULL AND event_type = 'IMPRISONMENT_STATUS-CHANGED'),
e AS (SELECT CAST(le AS DOUBLE) AS le FROM range(1, 21) t(le) UNION ALL SELECT CAST('Infinity' AS DOUBLE))
SELECT e.le, CAST((SELECT count(*) FROM v WHERE x <= e.le) AS BIGINT) AS n,
    CAST((SELECT count(x) FROM v) AS BIGINT) AS count, CAST((SELECT coalesce(sum(x), 0) FROM v) AS BIGINT) AS sum,
    CAST((SELECT max(x) FROM v) AS BIGINT) AS max
FROM e
