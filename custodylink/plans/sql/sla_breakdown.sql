SELECT bucket, category, CAST(count(*) AS BIGINT) AS n FROM (
    SELECT CASE WHEN processed_date IS NOT NULL THEN 'completed'
                WHEN created_date < TIMESTAMP '2024-03-25 00:00:00' THEN 'exceeded-sla' ELSE 'waiting' END AS bucket,
        CASE status WHEN 'NO_MATCH' THEN 'no-match' WHEN 'NO_MATCH_WITH_SENTENCE_DATE' THEN 'no-match-sentence'
            WHEN 'TOO_MANY_MATCHES' THEN 'too-many-matches' WHEN 'BOOKING_NUMBER_NOT_ASSIGNED' THEN 'book-number-set-fail'
            WHEN 'LOCATION_NOT_UPDATED' THEN 'location-set-fail' WHEN 'ERROR' THEN 'error-fail' ELSE 'other' END AS category
    FROM ledger WHERE event_type = 'IMPRISONMENT_STATUS-CHANGED'
) GROUP BY bucket, category
