SELECT record_id, transaction_id, user_id, card_id, amount, currency, merchant, device_id, ip, score,
       TIMESTAMP '2025-11-01 12:00:00' AS ingest_ts
FROM {{scored_archive}}
WHERE score >= 1
