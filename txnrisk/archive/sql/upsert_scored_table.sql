WITH versions AS (
    SELECT transaction_id, ts, user_id, card_id, amount, score, received_at AS version_ts, false AS is_message,
           record_id AS id
    FROM {{scored_archive}}
    UNION ALL
    SELECT transaction_id, ts, user_id, card_id, amount, score, broker_ts, true, message_id FROM {{scored_topic}}
)
SELECT * EXCLUDE (is_message, id),
       CASE WHEN NOT is_message THEN 'kept'
            WHEN bool_and(is_message) OVER (PARTITION BY transaction_id) THEN 'inserted'
            ELSE 'updated'
       END AS action
FROM versions
WHERE transaction_id <> ''
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY version_ts DESC, is_message DESC, id DESC) = 1
