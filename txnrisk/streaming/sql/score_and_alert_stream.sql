-- Leaves out ingest_ts, the processing time.
SELECT transaction_id, user_id, card_id, amount, currency, merchant, device_id, ip, score
FROM {{scored_topic}}
WHERE score >= 1
