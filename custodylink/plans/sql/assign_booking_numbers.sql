WITH requests AS (
    SELECT b.booking_id, b.offender_no, b.booking_no, d.start_date FROM bookings b
    JOIN (SELECT booking_id, max(CASE WHEN consecutive_to IS NULL THEN start_date END) AS start_date
          FROM sentence_terms GROUP BY booking_id) d ON d.booking_id = b.booking_id
    WHERE b.active_flag AND d.start_date IS NOT NULL AND b.offender_no IS NOT NULL
),
conv AS (SELECT DISTINCT ON (crn, conviction_index) * FROM convictions),
targets AS (
    SELECT r.booking_id, p.crn, c.conviction_index, c.custody.booking_number AS previous
    FROM requests r JOIN probation_cases p ON p.noms_number = r.offender_no
    JOIN conv c ON c.crn = p.crn
    WHERE c.custody IS NOT NULL AND c.active AND c.sentence.start_date IS NOT NULL
      AND abs(date_diff('day', r.start_date, c.sentence.start_date)) <= 7
),
per AS (SELECT booking_id, count(*) AS n, min(crn) AS crn, arg_min(conviction_index, crn || '|' || conviction_index) AS ci,
        arg_min(previous, crn || '|' || conviction_index) AS previous FROM targets GROUP BY booking_id),
assigned AS (
    SELECT r.booking_id, CASE WHEN p.n IS NULL THEN 'NOT_FOUND' WHEN p.n > 1 THEN 'DUPLICATES'
        WHEN p.previous IS NULL THEN 'INSERTED' WHEN p.previous = r.booking_no THEN 'ALREADY_SET' ELSE 'UPDATED' END AS result,
        CASE WHEN p.n = 1 THEN p.crn END AS crn, CASE WHEN p.n = 1 THEN p.ci END AS conviction_index
    FROM requests r LEFT JOIN per p ON p.booking_id = r.booking_id
)
SELECT booking_id, result, crn, conviction_index FROM assigned
