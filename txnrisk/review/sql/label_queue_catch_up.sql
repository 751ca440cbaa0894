SELECT transaction_id AS tx_id, message_id, TIMESTAMP '2025-11-01 12:00:00' AS queued_at,
       coalesce(user_id, '') AS user_id, coalesce(card_id, '') AS card_id, amount,
       coalesce(currency, '') AS currency, coalesce(merchant, '') AS merchant, score
FROM {{decoded_alerts}}
WHERE is_identified AND transaction_id NOT IN (SELECT tx_id FROM {{queue_lines}} WHERE tx_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY broker_ts, message_id) = 1
