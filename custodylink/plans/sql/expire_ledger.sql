SELECT id, booking_id, status, processed_date, delete_by FROM ledger WHERE delete_by < 1713139200
