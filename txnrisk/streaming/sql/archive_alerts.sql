SELECT message_id, broker_ts, body IS NOT NULL AS is_valid, transaction_id, user_id, card_id, amount, currency,
       merchant, device_id, ip, score, ingest_ts
FROM {{decoded_alerts}}
