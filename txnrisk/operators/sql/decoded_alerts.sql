-- The alert topic. `body` is the payload where it is a JSON object.
SELECT * REPLACE (make_timestamp(epoch_us(broker_ts)) AS broker_ts),
       body ->> 'transaction_id' AS transaction_id,
       json_type(body, 'transaction_id') = 'VARCHAR' AND transaction_id <> '' AS is_identified,
       body ->> 'user_id' AS user_id,
       body ->> 'card_id' AS card_id,
       TRY_CAST((body -> 'amount')::VARCHAR AS DOUBLE) AS amount,
       body ->> 'currency' AS currency,
       body ->> 'merchant' AS merchant,
       body ->> 'device_id' AS device_id,
       body ->> 'ip' AS ip,
       TRY_CAST((body -> 'score')::VARCHAR AS DOUBLE) AS score,
       make_timestamp(epoch_us(TRY_CAST(body ->> 'ingest_ts' AS TIMESTAMPTZ))) AS ingest_ts
FROM (
    SELECT *, try(decode(payload)) AS text, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
    FROM alert_messages
)
