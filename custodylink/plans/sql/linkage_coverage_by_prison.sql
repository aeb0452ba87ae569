SELECT agency_id, CAST(count(*) AS BIGINT) AS bookings,
    CAST(count(*) FILTER (WHERE offender_no IN (SELECT noms_number FROM probation_cases WHERE noms_number IS NOT NULL)) AS BIGINT) AS linked,
    count(*) FILTER (WHERE offender_no IN (SELECT noms_number FROM probation_cases WHERE noms_number IS NOT NULL)) / count(*) AS share
FROM bookings WHERE active_flag GROUP BY agency_id
