SELECT record_id, transaction_id, ts, user_id, card_id, amount, currency, merchant, device_id, ip, is_high_risk_country,
       base_score, high_risk_flag, large_amount_flag, score, TIMESTAMP '2025-11-01 12:00:00' AS ingest_ts
FROM {{scored_archive}}
