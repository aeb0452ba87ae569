SELECT id, reason IS NOT NULL AS error, CASE WHEN reason IS NOT NULL THEN false END AS done,
    CASE WHEN reason IS NOT NULL THEN 'ERROR' END AS status, reason AS error_reason
FROM (
    SELECT l.id, CASE
        WHEN NOT coalesce(json_valid(l.message) AND json_type(CASE WHEN json_valid(l.message) THEN l.message ELSE '[]' END) = 'OBJECT', false)
             OR json_type(l.message, '$.bookingId') IS NULL
             OR NOT regexp_full_match(l.message->>'$.bookingId', '-?[0-9]+') THEN 'bad_message'
        WHEN b.booking_id IS NULL THEN 'booking_not_found'
    END AS reason
    FROM ledger l LEFT JOIN bookings b ON b.booking_id = l.booking_id
    WHERE l.processed_date IS NULL
)
