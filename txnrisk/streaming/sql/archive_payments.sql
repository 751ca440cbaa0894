SELECT message_id AS record_id, transaction_id, ts, user_id, card_id, amount, currency, merchant, device_id, ip,
       is_high_risk_country,
       CASE WHEN try(json_type(labels)) = 'ARRAY' THEN from_json(labels, '["VARCHAR"]') END AS labels,
       broker_ts AS received_at
FROM {{decoded_messages}}
