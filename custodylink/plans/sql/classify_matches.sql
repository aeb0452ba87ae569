WITH first_prisoner AS (
    SELECT offender_no, arg_min(pnc_number, ordinal) AS pnc_number, arg_min(cro_number, ordinal) AS cro_number
    FROM prisoners GROUP BY offender_no
),
req AS (
    SELECT b.booking_id, b.first_name, b.last_name AS surname, b.date_of_birth AS dob,
        nullif(upper(trim(b.offender_no)), '') AS noms, nullif(upper(trim(f.pnc_number)), '') AS pnc, nullif(upper(trim(f.cro_number)), '') AS cro
    FROM bookings b JOIN first_prisoner f ON f.offender_no = b.offender_no
    WHERE b.active_flag
),
cases AS (
    SELECT crn, first_name, surname, date_of_birth AS dob, aliases,
        nullif(upper(trim(noms_number)), '') AS noms, nullif(upper(trim(pnc_number)), '') AS pnc, nullif(upper(trim(cro_number)), '') AS cro
    FROM probation_cases WHERE current_disposal = '1'
),
pairs AS (
    SELECT r.booking_id, c.crn, CASE
        WHEN ids_ok AND coalesce(nullif(upper(trim(r.first_name)), '') = nullif(upper(trim(c.first_name)), ''), false) AND coalesce(nullif(upper(trim(r.surname)), '') = nullif(upper(trim(c.surname)), ''), false)
             AND coalesce(r.dob = c.dob, false) THEN 1
        WHEN ids_ok AND EXISTS (
            SELECT 1 FROM (SELECT unnest(c.aliases) AS a) x
            WHERE coalesce(nullif(upper(trim(r.first_name)), '') = nullif(upper(trim(x.a.first_name)), ''), false) AND coalesce(nullif(upper(trim(r.surname)), '') = nullif(upper(trim(x.a.surname)), ''), false)
              AND coalesce(r.dob = x.a.date_of_birth, false)) THEN 2
        ELSE 3 END AS tier
    FROM (
        SELECT r.*, c.crn AS c_crn,
            (r.pnc IS NULL OR coalesce(r.pnc = c.pnc, false)) AND (r.cro IS NULL OR coalesce(r.cro = c.cro, false)) AS ids_ok
        FROM req r JOIN cases c ON r.noms = c.noms
    ) r JOIN cases c ON c.crn = r.c_crn
    UNION ALL SELECT r.booking_id, c.crn, 4 FROM req r JOIN cases c ON r.pnc = c.pnc
    UNION ALL SELECT r.booking_id, c.crn, 4 FROM req r JOIN cases c ON r.cro = c.cro
),
best AS (SELECT booking_id, crn, min(tier) AS tier FROM pairs GROUP BY booking_id, crn),
candidates AS (
    SELECT booking_id, ['ALL_SUPPLIED', 'ALL_SUPPLIED_ALIAS', 'NUMBER_KEY', 'EXTERNAL_KEY'][tier] AS matched_by, crn
    FROM (SELECT *, min(tier) OVER (PARTITION BY booking_id) AS best_tier FROM best) WHERE tier = best_tier
    UNION ALL
    SELECT booking_id, 'NOTHING', NULL FROM req WHERE booking_id NOT IN (SELECT booking_id FROM best)
),
booking_dates AS (
    SELECT booking_id, max(CASE WHEN consecutive_to IS NULL THEN start_date END) AS start_date
    FROM sentence_terms GROUP BY booking_id
),
custodial AS (
    SELECT DISTINCT crn, sentence.start_date AS start_date FROM convictions
    WHERE custody IS NOT NULL AND sentence IS NOT NULL AND sentence.start_date IS NOT NULL
),
confirmed AS (
    SELECT DISTINCT c.booking_id, c.crn FROM candidates c
    JOIN booking_dates d ON d.booking_id = c.booking_id AND d.start_date IS NOT NULL
    WHERE c.crn IS NOT NULL AND EXISTS (
        SELECT 1 FROM custodial k WHERE k.crn = c.crn AND abs(date_diff('day', d.start_date, k.start_date)) <= 7)
),
stats AS (
    SELECT c.booking_id, max(c.matched_by) AS matched_by, CAST(count(c.crn) AS BIGINT) AS matches,
        coalesce(string_agg(c.crn, ', ' ORDER BY c.crn), '') AS crns,
        CAST((SELECT count(*) FROM confirmed f WHERE f.booking_id = c.booking_id) AS BIGINT) AS filtered_matches,
        coalesce((SELECT string_agg(f.crn, ', ' ORDER BY f.crn) FROM confirmed f WHERE f.booking_id = c.booking_id), '') AS filtered_crns,
        min(c.crn) AS first_crn,
        (SELECT min(f.crn) FROM confirmed f WHERE f.booking_id = c.booking_id) AS confirmed_crn
    FROM candidates c GROUP BY c.booking_id
),
classified AS (
    SELECT booking_id, outcome,
        CASE WHEN outcome = 'LINKED' THEN first_crn WHEN outcome = 'NEW_LINK' THEN confirmed_crn END AS crn,
        CASE outcome WHEN 'NO_MATCH' THEN '' WHEN 'NO_MATCH_WITH_SENTENCE_DATE' THEN crns
            WHEN 'TOO_MANY_MATCHES' THEN filtered_crns WHEN 'NEW_LINK' THEN confirmed_crn END AS matching_crns
    FROM (
        SELECT *, CASE
            WHEN matched_by IN ('ALL_SUPPLIED', 'ALL_SUPPLIED_ALIAS', 'NUMBER_KEY') THEN 'LINKED'
            WHEN filtered_matches = 0 AND matches = 0 THEN 'NO_MATCH'
            WHEN filtered_matches = 0 THEN 'NO_MATCH_WITH_SENTENCE_DATE'
            WHEN filtered_matches >= 2 THEN 'TOO_MANY_MATCHES'
            ELSE 'NEW_LINK' END AS outcome
        FROM stats
    )
),
links AS (
    SELECT crn, arg_max(b.offender_no, l.booking_id) AS offender_no, max(l.booking_id) AS booking_id
    FROM classified l JOIN bookings b ON b.booking_id = l.booking_id
    WHERE l.outcome = 'NEW_LINK' GROUP BY crn
)
SELECT booking_id, outcome, crn, matching_crns FROM classified
