SELECT id, booking_id, retry_count, created_date, delete_by, event_type, status, processed_date,
    processed_date IS NOT NULL AS finished,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(delete_by) AS expires_at
FROM ledger
