SELECT location_id, status, CAST(count(*) AS BIGINT) AS n, min(created_date) AS oldest,
    CAST(count(*) FILTER (WHERE retry_count >= 1) AS BIGINT) AS retrying
FROM ledger WHERE processed_date IS NULL GROUP BY location_id, status
