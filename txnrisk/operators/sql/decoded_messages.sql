-- The transaction topic. `body` is the payload where it is a JSON object.
SELECT * REPLACE (make_timestamp(epoch_us(broker_ts)) AS broker_ts),
       body ->> 'transaction_id' AS transaction_id,
       body ->> 'timestamp' AS time_text,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
            THEN TRY_CAST(time_text AS TIMESTAMP)
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(TRY_CAST(time_text AS TIMESTAMPTZ)))
       END AS ts,
       body ->> 'user_id' AS user_id,
       body ->> 'card_id' AS card_id,
       TRY_CAST((body -> 'amount')::VARCHAR AS DOUBLE) AS amount,
       body ->> 'currency' AS currency,
       body ->> 'merchant' AS merchant,
       body ->> 'device_id' AS device_id,
       body ->> 'ip' AS ip,
       CASE (body -> 'is_high_risk_country')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
           AS is_high_risk_country,
       body ->> 'labels' AS labels
FROM (
    SELECT *, try(decode(payload)) AS text, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
    FROM raw_messages
)
