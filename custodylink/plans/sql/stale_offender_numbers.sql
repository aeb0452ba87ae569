WITH pairs AS (
    SELECT DISTINCT i.booking_id, trim(i.value, ' 	
') AS old_no, b.offender_no AS new_no
    FROM booking_identifiers i JOIN bookings b ON b.booking_id = i.booking_id
    WHERE i.type = 'MERGED'
), replaced AS (
    SELECT old_no, new_no, count(*) AS bookings
    FROM pairs
    WHERE length(old_no) > 0 AND old_no IS DISTINCT FROM new_no
      AND old_no NOT IN (SELECT offender_no FROM bookings)
    GROUP BY old_no, new_no
)
SELECT c.crn, r.old_no AS held_offender_no, r.new_no AS current_offender_no, r.bookings,
       EXISTS (SELECT 1 FROM probation_cases o WHERE o.noms_number = r.new_no) AS current_already_held
FROM probation_cases c JOIN replaced r ON c.noms_number = r.old_no
