-- The queue's seven text fields of each valid alert. Numbers keep their spelling.
SELECT message_id,
       coalesce(transaction_id, '') AS tx_id,
       coalesce(user_id, '') AS user_id,
       coalesce(card_id, '') AS card_id,
       if(amount IS NULL, coalesce(body ->> 'amount', ''), regexp_extract(body, '"amount": *([^,} ]+)', 1)) AS amount,
       coalesce(currency, '') AS currency,
       coalesce(merchant, '') AS merchant,
       if(score IS NULL, coalesce(body ->> 'score', ''), regexp_extract(body, '"score": *([^,} ]+)', 1)) AS score
FROM {{decoded_alerts}}
WHERE body IS NOT NULL
