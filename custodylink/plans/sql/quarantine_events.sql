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
quarantined AS (
    SELECT delivery_id, received_at, reason, body AS raw FROM (
        SELECT d.*, CASE
            WHEN NOT d.ok THEN 'bad_json'
            WHEN d.event_type IS NULL THEN 'no_type'
            WHEN d.event_type IN ('IMPRISONMENT_STATUS-CHANGED', 'BOOKING_NUMBER-CHANGED') AND d.booking_id IS NULL THEN 'bad_booking_id'
            WHEN d.event_type IN ('IMPRISONMENT_STATUS-CHANGED', 'BOOKING_NUMBER-CHANGED')
                 AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = d.booking_id) THEN 'booking_not_found'
            WHEN d.event_type = 'IMPRISONMENT_STATUS-CHANGED' AND d.status_seq IS NOT DISTINCT FROM 0
                 AND NOT EXISTS (SELECT 1 FROM sentence_details s WHERE s.booking_id = d.booking_id) THEN 'sentence_detail_not_found'
        END AS reason
        FROM decoded d
    ) WHERE reason IS NOT NULL
)
SELECT * FROM quarantined
