WITH entries AS (
    SELECT * FROM {{queue_lines}} WHERE tx_id IS NOT NULL
), queued AS (
    SELECT tx_id, count(*) AS lines, min(queued_at) AS first_queued_at FROM entries GROUP BY ALL
), alerts AS (
    SELECT transaction_id AS tx_id, count(*) AS messages, min(broker_ts) AS first_alert_ts
    FROM {{decoded_alerts}}
    WHERE is_identified
    GROUP BY ALL
)
SELECT tx_id, coalesce(messages, 0) AS alert_count, coalesce(lines, 0) AS queue_count, first_alert_ts, first_queued_at,
       CASE WHEN messages = lines THEN 'matched'
            WHEN messages <> lines THEN 'count_differs'
            WHEN messages IS NULL THEN 'queue_only'
            WHEN first_alert_ts <= (SELECT max(queued_at) FROM entries) THEN 'lost'
            ELSE 'pending'
       END AS status
FROM alerts FULL JOIN queued USING (tx_id)
