SELECT
    CAST(count(*) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE processed_date IS NOT NULL) AS BIGINT) AS completed_total,
    CAST(count(*) FILTER (WHERE processed_date IS NOT NULL AND status IS DISTINCT FROM 'NO_LONGER_VALID') AS BIGINT) AS completed_success,
    CAST(count(*) FILTER (WHERE processed_date IS NOT NULL AND status IS NOT DISTINCT FROM 'NO_LONGER_VALID') AS BIGINT) AS completed_rejected,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date >= TIMESTAMP '2024-03-25 00:00:00') AS BIGINT) AS waiting_total,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date >= TIMESTAMP '2024-03-25 00:00:00' AND retry_count = 0) AS BIGINT) AS waiting_new,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date >= TIMESTAMP '2024-03-25 00:00:00' AND retry_count <> 0) AS BIGINT) AS waiting_retry,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date >= TIMESTAMP '2024-03-25 00:00:00' AND status = 'NO_MATCH') AS BIGINT) AS waiting_no_match,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date >= TIMESTAMP '2024-03-25 00:00:00' AND status = 'NO_MATCH_WITH_SENTENCE_DATE') AS BIGINT) AS waiting_no_match_sentence,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date >= TIMESTAMP '2024-03-25 00:00:00' AND status = 'TOO_MANY_MATCHES') AS BIGINT) AS waiting_too_many_matches,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date >= TIMESTAMP '2024-03-25 00:00:00' AND status = 'BOOKING_NUMBER_NOT_ASSIGNED') AS BIGINT) AS waiting_book_number_set_fail,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date >= TIMESTAMP '2024-03-25 00:00:00' AND status = 'LOCATION_NOT_UPDATED') AS BIGINT) AS waiting_location_set_fail,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date >= TIMESTAMP '2024-03-25 00:00:00' AND status = 'ERROR') AS BIGINT) AS waiting_error_fail,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date < TIMESTAMP '2024-03-25 00:00:00') AS BIGINT) AS exceeded_total,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date < TIMESTAMP '2024-03-25 00:00:00' AND status = 'NO_MATCH') AS BIGINT) AS exceeded_no_match,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date < TIMESTAMP '2024-03-25 00:00:00' AND status = 'NO_MATCH_WITH_SENTENCE_DATE') AS BIGINT) AS exceeded_no_match_sentence,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date < TIMESTAMP '2024-03-25 00:00:00' AND status = 'TOO_MANY_MATCHES') AS BIGINT) AS exceeded_too_many_matches,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date < TIMESTAMP '2024-03-25 00:00:00' AND status = 'BOOKING_NUMBER_NOT_ASSIGNED') AS BIGINT) AS exceeded_book_number_set_fail,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date < TIMESTAMP '2024-03-25 00:00:00' AND status = 'LOCATION_NOT_UPDATED') AS BIGINT) AS exceeded_location_set_fail,
    CAST(count(*) FILTER (WHERE processed_date IS NULL AND created_date < TIMESTAMP '2024-03-25 00:00:00' AND status = 'ERROR') AS BIGINT) AS exceeded_error_fail
FROM ledger WHERE event_type = 'IMPRISONMENT_STATUS-CHANGED'
