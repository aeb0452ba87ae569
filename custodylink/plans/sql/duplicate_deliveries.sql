WITH b AS (
    SELECT delivery_id, received_at, CASE WHEN ok THEN body ELSE '{}' END AS jb, ok FROM (
        SELECT *, coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT', false) AS ok FROM envelopes
    )
),
m AS (SELECT *, json_extract_string(jb, '$.Message') AS msg FROM b),
raw AS (
    SELECT delivery_id, received_at, json_extract_string(jb, '$.MessageId') AS message_id FROM m
    WHERE ok AND coalesce(json_valid(msg), false)
      AND json_type(CASE WHEN json_valid(msg) THEN msg ELSE '{}' END) = 'OBJECT'
)
SELECT message_id, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT delivery_id) AS BIGINT) AS distinct_deliveries,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM raw WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1
