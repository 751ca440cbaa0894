WITH audits AS (
    SELECT transaction_id, last(is_fraud ORDER BY decided_at, verdict_id) AS is_fraud
    FROM verdicts
    WHERE origin = 'audit' AND is_fraud IS NOT NULL
    GROUP BY transaction_id
), strata AS (
    SELECT date_trunc('week', received_date)::DATE AS week_start, if(score >= 0.5, 'near', 'low') AS band,
           count(*) AS payment_count, count(is_fraud) AS audited_count, count(*) FILTER (is_fraud) AS fraud_count
    FROM {{first_deliveries}} LEFT JOIN audits USING (transaction_id)
    WHERE transaction_id <> '' AND score < 1
    GROUP BY ALL
), intervals AS (
    SELECT *, 1.96::DOUBLE AS z, nullif(audited_count, 0) AS n, fraud_count / n AS p,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM strata
)
SELECT week_start, band, payment_count, audited_count, fraud_count, payment_count * p AS estimated_frauds,
       (payment_count * (centre - margin))::BIGINT AS at_least, (payment_count * (centre + margin))::BIGINT AS at_most
FROM intervals
