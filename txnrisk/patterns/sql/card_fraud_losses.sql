WITH frauds AS (
    SELECT card_id, received_at, spend,
           min(received_at) FILTER (score >= 1) OVER (PARTITION BY card_id) AS first_alert_at,
           min(labelled_at) OVER (PARTITION BY card_id) AS confirmed_at,
           coalesce(received_at < first_alert_at, true) AS unnoticed
    FROM {{first_deliveries}} JOIN {{current_labels}} USING (transaction_id)
    WHERE is_fraud AND card_id <> ''
)
SELECT card_id, first_alert_at, confirmed_at, count(*) AS fraud_count, coalesce(sum(spend), 0) AS fraud_amount,
       count(*) FILTER (unnoticed) AS count_before_alert,
       coalesce(sum(spend) FILTER (unnoticed), 0) AS amount_before_alert,
       count(*) FILTER (received_at > confirmed_at) AS count_after_verdict,
       coalesce(sum(spend) FILTER (received_at > confirmed_at), 0) AS amount_after_verdict
FROM frauds
GROUP BY ALL
