SELECT booking_id, max(CASE WHEN consecutive_to IS NULL THEN start_date END) AS start_date
FROM sentence_terms GROUP BY booking_id
