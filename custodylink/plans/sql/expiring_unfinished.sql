SELECT location_id, event_type, status, CAST(count(*) AS BIGINT) AS n,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(min(delete_by)) AS first_expiry
FROM ledger
WHERE processed_date IS NULL AND delete_by >= 1711929600 AND delete_by < 1712534400
GROUP BY location_id, event_type, status
