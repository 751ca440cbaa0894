SELECT message_id, transaction_id, ts, user_id, card_id, amount, currency, merchant, device_id, ip,
       is_high_risk_country, labels
FROM {{decoded_messages}}
