SELECT tx_id,
       row_number() OVER (ORDER BY max(entry.score) DESC NULLS LAST, min(queued_at), tx_id) AS place,
       max(entry.score) AS score,
       max(amount) AS amount,
       min(queued_at) AS first_queued_at,
       date_diff('second', min(queued_at), TIMESTAMP '2025-11-01 12:00:00') AS waiting_seconds,
       count(*) AS line_count
FROM {{queue_lines}} AS entry
WHERE tx_id IS NOT NULL AND tx_id NOT IN (SELECT transaction_id FROM verdicts WHERE is_fraud IS NOT NULL)
GROUP BY tx_id
