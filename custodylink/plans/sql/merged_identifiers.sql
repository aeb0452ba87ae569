SELECT DISTINCT i.booking_id, trim(i.value, ' 	
') AS old_offender_no, b.offender_no AS new_offender_no
FROM booking_identifiers i JOIN bookings b ON b.booking_id = i.booking_id
WHERE i.type = 'MERGED'
