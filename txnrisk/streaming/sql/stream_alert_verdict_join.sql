SELECT message_id, verdict_id, alert.transaction_id, is_fraud,
       (epoch_us(decided_at) - epoch_us(broker_ts)) / 1e6 AS seconds_to_verdict
FROM {{decoded_alerts}} AS alert
LEFT JOIN {{distinct_verdicts}} AS verdict
    ON verdict.transaction_id = alert.transaction_id AND decided_at BETWEEN broker_ts AND broker_ts + INTERVAL 7 DAY
WHERE is_identified
