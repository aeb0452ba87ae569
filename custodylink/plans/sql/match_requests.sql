WITH first AS (
    SELECT offender_no, arg_min(pnc_number, ordinal) AS pnc_number, arg_min(cro_number, ordinal) AS cro_number
    FROM prisoners GROUP BY offender_no
)
SELECT b.booking_id, b.first_name, b.last_name AS surname, b.date_of_birth, b.offender_no AS noms_number,
    f.pnc_number, f.cro_number, true AS active_sentence, f.offender_no IS NOT NULL AS found
FROM bookings b LEFT JOIN first f ON f.offender_no = b.offender_no
