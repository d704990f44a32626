SELECT DISTINCT record_id, sent_at, sent_at::DATE AS sent_date, * EXCLUDE (record_id, sent_at)
FROM transaction_feed
