WITH pairs AS (
    SELECT DISTINCT i.booking_id, trim(i.value, ' 	
') AS old_offender_no, b.offender_no AS new_offender_no
    FROM booking_identifiers i JOIN bookings b ON b.booking_id = i.booking_id WHERE i.type = 'MERGED'
),
winners AS (SELECT old_offender_no, max(booking_id) AS booking_id, arg_max(new_offender_no, booking_id) AS new_offender_no
            FROM pairs GROUP BY old_offender_no),
judged AS (
    SELECT w.*, CASE
        WHEN NOT EXISTS (SELECT 1 FROM probation_cases p WHERE p.noms_number = w.old_offender_no) THEN 'NOT_FOUND'
        WHEN EXISTS (SELECT 1 FROM probation_cases p WHERE p.noms_number = w.new_offender_no) THEN 'CONFLICT'
        ELSE 'UPDATED' END AS result
    FROM winners w
),
pair_results AS (
    SELECT booking_id, old_offender_no, new_offender_no, result FROM judged
    UNION ALL
    SELECT p.booking_id, p.old_offender_no, p.new_offender_no, 'NOT_FOUND' FROM pairs p
    WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.old_offender_no = p.old_offender_no AND w.booking_id = p.booking_id)
),
rekeys AS (
    SELECT p.crn, j.new_offender_no, j.old_offender_no, j.booking_id FROM probation_cases p
    JOIN judged j ON j.old_offender_no = p.noms_number WHERE j.result = 'UPDATED'
)
SELECT r.crn, 'probation-case.prison-identifier.updated' AS event_type, 1 AS version,
    TIMESTAMP '2024-04-01 00:00:00' AS occurred_at,
    [{'type': 'CRN', 'value': r.crn}, {'type': 'NOMS', 'value': r.new_offender_no}] AS identifiers,
    MAP {'bookingNumber': b.booking_no, 'previousNomsNumber': r.old_offender_no} AS additional_information
FROM rekeys r JOIN bookings b ON b.booking_id = r.booking_id
