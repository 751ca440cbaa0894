SELECT message_id, body IS NOT NULL AS is_object,
       list_count([transaction_id, time_text, user_id, card_id, amount::VARCHAR, currency, merchant, device_id, ip,
                   is_high_risk_country::VARCHAR, labels])::INT AS filled_fields
FROM {{decoded_messages}}
