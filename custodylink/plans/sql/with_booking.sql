SELECT l.id, l.booking_id, b.booking_id IS NOT NULL AS found, b.offender_no, b.active_flag, b.agency_id
FROM ledger l LEFT JOIN bookings b ON b.booking_id = l.booking_id
