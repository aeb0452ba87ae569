SELECT location_id,
    CAST(count(*) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE processed_date IS NOT NULL AND status IS DISTINCT FROM 'NO_LONGER_VALID') AS BIGINT) AS completed_success,
    CAST(count(*) FILTER (WHERE processed_date IS NOT NULL AND status IS NOT DISTINCT FROM 'NO_LONGER_VALID') AS BIGINT) AS completed_rejected,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date >= TIMESTAMP '2024-03-25 00:00:00') AS BIGINT) AS waiting_total,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date < TIMESTAMP '2024-03-25 00:00:00') AS BIGINT) AS exceeded_total,
    min(CASE WHEN processed_date IS NULL THEN created_date END) AS oldest_unfinished
FROM ledger WHERE event_type = 'IMPRISONMENT_STATUS-CHANGED'
GROUP BY location_id
