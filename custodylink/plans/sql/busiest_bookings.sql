SELECT booking_id, unfinished, retrying, event_types, max_retries, oldest, newest,
       CAST(row_number() OVER (ORDER BY unfinished DESC, booking_id) AS INTEGER) AS rank
FROM (
    SELECT booking_id,
           count(*) AS unfinished,
           count(*) FILTER (WHERE retry_count >= 1) AS retrying,
           count(DISTINCT event_type) AS event_types,
           max(retry_count) AS max_retries,
           min(created_date) AS oldest,
           max(created_date) AS newest
    FROM ledger
    WHERE processed_date IS NULL
    GROUP BY booking_id
)
ORDER BY unfinished DESC, booking_id
LIMIT 20
