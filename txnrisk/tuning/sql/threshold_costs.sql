WITH payments AS (
    SELECT score, is_fraud,
           amount * CASE WHEN upper(trim(currency)) = 'USD' THEN 1 ELSE (
               SELECT last(usd_per_unit ORDER BY rate_date, rate_id) FROM fx_rates rate
               WHERE upper(trim(rate.currency)) = upper(trim(payment.currency))
                 AND rate_date <= event_date AND usd_per_unit > 0
           ) END AS usd
    FROM {{first_deliveries}} payment LEFT JOIN {{current_labels}} USING (transaction_id)
), scores AS (
    SELECT score, count(*) AS payments, count(*) FILTER (is_fraud IS NULL) AS unlabelled,
           count(*) FILTER (is_fraud AND isfinite(usd) IS NOT TRUE) AS unpriced,
           sum(usd) FILTER (is_fraud AND usd > 0 AND isfinite(usd)) AS fraud_usd
    FROM payments
    GROUP BY score
)
SELECT TRY_CAST(score * 1000 AS BIGINT) AS threshold_milli,
       (sum(payments) OVER (ORDER BY score DESC))::BIGINT AS alert_count,
       5::DOUBLE * alert_count AS review_usd,
       coalesce(sum(fraud_usd) OVER below, 0) AS missed_fraud_usd,
       review_usd + missed_fraud_usd AS total_usd,
       (sum(unlabelled) OVER (ORDER BY score DESC))::BIGINT AS unlabelled_alerts,
       coalesce(sum(unlabelled) OVER below, 0)::BIGINT AS unlabelled_passed,
       coalesce(sum(unpriced) OVER below, 0)::BIGINT AS unpriced_missed_frauds
FROM scores
WINDOW below AS (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
