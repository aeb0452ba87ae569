WITH due AS (
    SELECT DISTINCT booking_id FROM ledger
    WHERE processed_date IS NULL AND retry_count = 0 AND created_date < TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 3 DAY
),
pending AS (SELECT l.* FROM ledger l WHERE l.processed_date IS NULL AND l.booking_id IN (SELECT booking_id FROM due)),
survivors AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY booking_id, event_type ORDER BY created_date DESC, id) AS rn FROM pending p
    ) WHERE rn = 1
)
SELECT booking_id, event_type, id, created_date FROM survivors
