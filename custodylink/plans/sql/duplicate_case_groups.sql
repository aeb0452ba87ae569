WITH RECURSIVE held AS (
    SELECT crn, date_of_birth, 'PNC' AS kind, upper(trim(pnc_number)) AS value FROM probation_cases
    UNION ALL SELECT crn, date_of_birth, 'CRO', upper(trim(cro_number)) FROM probation_cases
    UNION ALL SELECT crn, date_of_birth, 'NOMS', upper(trim(noms_number)) FROM probation_cases
),
links AS (
    SELECT DISTINCT a.crn, b.crn AS other FROM held a JOIN held b
    ON a.kind = b.kind AND a.value = b.value AND a.date_of_birth = b.date_of_birth
    WHERE a.value <> ''
),
reached AS (
    SELECT crn, other FROM links
    UNION SELECT r.crn, l.other FROM reached r JOIN links l ON l.crn = r.other
),
grouped AS (SELECT crn, min(other) AS group_crn FROM reached GROUP BY crn)
SELECT g.crn, g.group_crn, s.cases, s.offender_numbers
FROM grouped g JOIN (
    SELECT group_crn, CAST(count(*) AS BIGINT) AS cases,
        CAST(count(DISTINCT nullif(upper(trim(noms_number)), '')) AS BIGINT) AS offender_numbers
    FROM grouped JOIN probation_cases USING (crn) GROUP BY group_crn HAVING count(*) >= 2
) s ON s.group_crn = g.group_crn
