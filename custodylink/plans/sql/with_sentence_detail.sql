SELECT l.id, l.booking_id, s.booking_id IS NOT NULL AS found, s.sentence_start_date,
    s.booking_id IS NOT NULL AND s.sentence_start_date IS NOT NULL AS has_start_date
FROM ledger l LEFT JOIN sentence_details s ON s.booking_id = l.booking_id
WHERE l.event_type = 'IMPRISONMENT_STATUS-CHANGED'
