SELECT id, booking_id, event_type, created_date FROM ledger
WHERE processed_date IS NULL AND retry_count = 0 AND created_date < TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 60 MINUTE
