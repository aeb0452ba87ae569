SELECT id, booking_id, event_type, retry_count, status FROM ledger
WHERE booking_id = 1000000 AND event_type = 'IMPRISONMENT_STATUS-CHANGED' AND processed_date IS NULL
