SELECT transaction_id, message_id, broker_ts, card_id, amount, score
FROM {{decoded_alerts}}
WHERE is_identified
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY broker_ts, message_id) = 1
