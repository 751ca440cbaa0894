SELECT message_id,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'not_object'
            WHEN coalesce(transaction_id, '') = '' THEN 'no_id'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN currency IN ('USD', 'EUR', 'GBP', 'EGP') THEN 'ok'
            ELSE 'bad_currency'
       END AS status,
       transaction_id,
       octet_length(payload)::INT AS payload_bytes
FROM {{decoded_messages}}
