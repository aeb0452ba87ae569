SELECT booking_id, offender_no, agency_id FROM bookings WHERE active_flag
