WITH held AS (
    SELECT 'PNC' AS kind, upper(trim(pnc_number)) AS value, offender_no, NULL AS crn, date_of_birth FROM prisoners
    UNION ALL SELECT 'CRO', upper(trim(cro_number)), offender_no, NULL, date_of_birth FROM prisoners
    UNION ALL SELECT 'PNC', upper(trim(pnc_number)), NULL, crn, date_of_birth FROM probation_cases
    UNION ALL SELECT 'CRO', upper(trim(cro_number)), NULL, crn, date_of_birth FROM probation_cases
)
SELECT kind, value, CAST(count(DISTINCT offender_no) AS BIGINT) AS offenders, CAST(count(DISTINCT crn) AS BIGINT) AS cases,
    CAST(count(DISTINCT date_of_birth) AS BIGINT) AS birth_dates
FROM held WHERE value <> '' GROUP BY kind, value
HAVING count(DISTINCT offender_no) >= 2 OR count(DISTINCT crn) >= 2
