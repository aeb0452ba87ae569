SELECT id, retry_count,
    CASE WHEN retry_count BETWEEN 1 AND 4 THEN 'short' WHEN retry_count BETWEEN 5 AND 10 THEN 'medium' ELSE 'long' END AS tier
FROM ledger WHERE processed_date IS NULL AND retry_count >= 1
