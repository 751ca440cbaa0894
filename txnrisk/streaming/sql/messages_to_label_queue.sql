-- Leaves out queued_at, the processing time.
SELECT coalesce(transaction_id, '') AS tx_id, coalesce(user_id, '') AS user_id, coalesce(card_id, '') AS card_id,
       amount, coalesce(currency, '') AS currency, coalesce(merchant, '') AS merchant, score
FROM {{scored_topic}}
WHERE score >= 1
