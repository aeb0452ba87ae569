WITH changes AS (SELECT created_date, processed_date FROM ledger WHERE event_type = 'IMPRISONMENT_STATUS-CHANGED'),
days AS (
    SELECT CAST(unnest(range(low, high + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (
        SELECT date_trunc('day', min(created_date)) AS low,
            date_trunc('day', greatest(max(created_date), max(processed_date))) AS high
        FROM changes
    )
)
SELECT day,
    CAST(count(*) FILTER (WHERE CAST(created_date AS DATE) = day) AS BIGINT) AS created,
    CAST(count(*) FILTER (WHERE CAST(processed_date AS DATE) = day) AS BIGINT) AS finished,
    CAST(count(*) FILTER (WHERE is_open AND created_date < day_end) AS BIGINT) AS open,
    CAST(count(*) FILTER (WHERE is_open AND created_date < day_end - INTERVAL 7 DAY) AS BIGINT) AS past_sla
FROM (
    SELECT *, processed_date IS NULL OR processed_date >= day_end AS is_open
    FROM (SELECT day, day + INTERVAL 1 DAY AS day_end FROM days) CROSS JOIN changes
)
GROUP BY day
