SELECT booking_id, booking_no, created_date, matching_crns AS crns,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(delete_by) AS delete_by, event_type, legal_status,
    location_description AS location, location_id, offender_no, recall, status,
    CAST(row_number() OVER (ORDER BY created_date, id) AS INTEGER) AS rank
FROM ledger WHERE processed_date IS NULL
