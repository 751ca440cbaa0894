WITH objects AS (
    SELECT broker_ts::DATE AS broker_date, body, count(*) OVER (PARTITION BY broker_date) AS day_objects
    FROM {{decoded_messages}}
    WHERE body IS NOT NULL
), entries AS (
    SELECT broker_date, day_objects, entry.key AS field_name,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string'
                ELSE lower(entry.type)
           END AS json_type
    FROM objects, json_each(body) AS entry
)
SELECT broker_date, field_name, json_type,
       count(*) AS message_count,
       count(*) / any_value(day_objects) AS share,
       CASE WHEN field_name = 'amount' THEN json_type IN ('number', 'null')
            WHEN field_name = 'is_high_risk_country' THEN json_type IN ('boolean', 'null')
            WHEN field_name = 'labels' THEN json_type IN ('array', 'null')
            ELSE json_type IN ('string', 'null') AND field_name IN
                ('transaction_id', 'timestamp', 'user_id', 'card_id', 'currency', 'merchant', 'device_id', 'ip')
       END AS expected
FROM entries
GROUP BY broker_date, field_name, json_type
