WITH first_alerts AS (
    SELECT transaction_id AS tx_id, broker_ts, ingest_ts
    FROM {{decoded_alerts}}
    WHERE is_identified
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY broker_ts, message_id) = 1
), queued AS (
    SELECT tx_id, min(queued_at) AS queued_at FROM {{queue_lines}} GROUP BY tx_id
), legs AS (
    SELECT broker_ts::DATE AS alert_date,
           (epoch_us(broker_ts) - epoch_us(ingest_ts)) / 1e6 AS to_topic,
           (epoch_us(queued_at) - epoch_us(broker_ts)) / 1e6 AS to_queue
    FROM first_alerts LEFT JOIN queued USING (tx_id)
)
SELECT alert_date, count(*) AS alert_count, count(to_queue) AS queued_count,
       avg(to_topic) AS mean_seconds_to_topic, max(to_topic) AS max_seconds_to_topic,
       avg(to_queue) AS mean_seconds_to_queue, max(to_queue) AS max_seconds_to_queue
FROM legs
GROUP BY alert_date
