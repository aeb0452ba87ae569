WITH messages AS (
    SELECT l.id, l.booking_id, l.created_date FROM ledger l
    WHERE l.processed_date IS NULL AND l.event_type = 'BOOKING_NUMBER-CHANGED'
      AND l.booking_id IN (SELECT booking_id FROM bookings)
),
pairs AS (
    SELECT DISTINCT m.id, m.booking_id, m.created_date, trim(i.value, ' \t\n\r') AS old_offender_no,
        b.offender_no AS new_offender_no
    FROM messages m JOIN booking_identifiers i ON i.booking_id = m.booking_id AND i.type = 'MERGED'
    JOIN bookings b ON b.booking_id = m.booking_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY old_offender_no ORDER BY created_date DESC, id) AS claim FROM pairs
),
judged AS (
    SELECT r.*, CASE
        WHEN r.claim > 1 THEN 'NOT_FOUND'
        WHEN NOT EXISTS (SELECT 1 FROM probation_cases p WHERE p.noms_number = r.old_offender_no) THEN 'NOT_FOUND'
        WHEN EXISTS (SELECT 1 FROM probation_cases p WHERE p.noms_number = r.new_offender_no) THEN 'CONFLICT'
        ELSE 'UPDATED' END AS result
    FROM ranked r
)
SELECT j.id, j.old_offender_no, j.new_offender_no, p.crn, j.result
FROM judged j JOIN probation_cases p ON p.noms_number = j.old_offender_no
WHERE j.result <> 'NOT_FOUND'
UNION ALL
SELECT id, old_offender_no, new_offender_no, NULL, result FROM judged WHERE result = 'NOT_FOUND'
