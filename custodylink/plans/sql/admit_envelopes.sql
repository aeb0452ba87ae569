WITH decoded AS (
    SELECT delivery_id, received_at, body, ok,
        CASE WHEN ok THEN json_extract_string(jb, '$.MessageId') END AS message_id,
        CASE WHEN ok THEN json_extract_string(jb, '$.MessageAttributes.eventType.Value') END AS event_type,
        CASE WHEN ok THEN
            CASE WHEN json_type(jm, '$.bookingId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(jm->>'$.bookingId' AS BIGINT)
                 WHEN json_type(jm, '$.bookingId') = 'VARCHAR' AND regexp_full_match(jm->>'$.bookingId', '[0-9]+')
                     THEN TRY_CAST(jm->>'$.bookingId' AS BIGINT) END END AS booking_id,
        CASE WHEN ok THEN
            CASE WHEN json_type(jm, '$.imprisonmentStatusSeq') IS NULL OR json_type(jm, '$.imprisonmentStatusSeq') = 'NULL' THEN 0
                 ELSE TRY_CAST(jm->>'$.imprisonmentStatusSeq' AS BIGINT) END END AS status_seq,
        CASE WHEN ok THEN TRY_CAST(jm->>'$.movementSeq' AS BIGINT) END AS movement_seq,
        CASE WHEN ok THEN msg END AS payload
    FROM (
        SELECT *, CASE WHEN ok THEN msg ELSE '{}' END AS jm FROM (
        SELECT *, coalesce(body_ok AND msg IS NOT NULL AND json_valid(msg)
            AND json_type(CASE WHEN json_valid(msg) THEN msg ELSE '{}' END) = 'OBJECT', false) AS ok
        FROM (
            SELECT *, CASE WHEN body_ok THEN json_extract_string(jb, '$.Message') END AS msg
            FROM (
                SELECT *, CASE WHEN body_ok THEN body ELSE '{}' END AS jb
                FROM (
                    SELECT DISTINCT delivery_id, received_at, body,
                        coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT', false) AS body_ok
                    FROM envelopes
                )
            )
        )
    ))
),
messages AS (
    SELECT message_id,
        min(received_at) AS created_date,
        arg_min(event_type, received_at) AS event_type,
        arg_min(booking_id, received_at) AS booking_id,
        arg_min(status_seq, received_at) AS status_seq,
        arg_min(movement_seq, received_at) AS movement_seq,
        arg_min(payload, received_at) AS payload
    FROM decoded WHERE ok GROUP BY message_id
)
SELECT m.message_id AS id, m.booking_id, m.event_type, m.created_date, 0 AS retry_count,
    CAST(floor(epoch(m.created_date)) AS BIGINT) + 30 * 86400 AS delete_by, 'VALIDATED' AS status,
    b.offender_no, b.booking_no, b.agency_id AS location_id, b.location_description, b.recall, b.legal_status
FROM messages m
JOIN bookings b ON b.booking_id = m.booking_id
LEFT JOIN sentence_details s ON s.booking_id = m.booking_id
WHERE (m.event_type = 'IMPRISONMENT_STATUS-CHANGED' AND m.status_seq = 0 AND s.sentence_start_date IS NOT NULL
       AND coalesce(b.active_flag, false))
   OR (m.event_type = 'BOOKING_NUMBER-CHANGED'
       AND EXISTS (SELECT 1 FROM booking_identifiers i WHERE i.booking_id = m.booking_id AND i.type = 'MERGED'))
