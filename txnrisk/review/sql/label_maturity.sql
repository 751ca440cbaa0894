WITH payments AS (
    SELECT greatest(0, (epoch_us(labelled_at) - epoch_us(min(received_at))) // 86400000000) AS age_days, is_fraud
    FROM {{labelled_archive}}
    WHERE is_fraud IS NOT NULL
    GROUP BY transaction_id, labelled_at, is_fraud
), ages AS (
    SELECT age_days, count(*) AS labelled_count, count(*) FILTER (is_fraud) AS fraud_count FROM payments GROUP BY 1
)
SELECT *,
       sum(labelled_count) OVER (ORDER BY age_days) / sum(labelled_count) OVER () AS labelled_share,
       sum(fraud_count) OVER (ORDER BY age_days) / nullif(sum(fraud_count) OVER (), 0) AS fraud_share
FROM ages
