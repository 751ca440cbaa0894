-- Leaves out ingest_ts, the processing time, and the message that holds it.
SELECT transaction_id, ts, user_id, card_id, amount, currency, merchant, device_id, ip, is_high_risk_country,
       base_score, high_risk_flag, large_amount_flag, score
FROM {{scored_topic}}
