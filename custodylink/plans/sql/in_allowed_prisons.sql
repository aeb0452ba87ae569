SELECT booking_id, agency_id FROM bookings
WHERE agency_id IN (SELECT agency_id FROM bookings WHERE regexp_matches(agency_id, '^[A-M]'))
