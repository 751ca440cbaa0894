SELECT currency, high_risk_flag, large_amount_flag, score >= 1 AS is_alert,
       count(*) AS row_count,
       count(is_fraud) AS labelled_count,
       count(*) FILTER (is_fraud) AS fraud_count,
       avg(is_fraud::INT) AS fraud_rate,
       coalesce(sum(spend) FILTER (is_fraud), 0) AS fraud_amount
FROM {{labelled_archive}}
GROUP BY ALL
