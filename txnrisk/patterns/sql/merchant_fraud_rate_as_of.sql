-- A verdict stands from just after it is made until the next one on the same payment.
WITH standing AS (
    SELECT transaction_id, is_fraud, decided_at,
           lead(decided_at) OVER (PARTITION BY transaction_id ORDER BY decided_at, verdict_id) AS replaced_at
    FROM {{distinct_verdicts}}
    WHERE is_fraud IS NOT NULL
), per_merchant AS (
    SELECT * FROM (SELECT DISTINCT merchant, transaction_id FROM transactions) JOIN standing USING (transaction_id)
)
SELECT record_id, payment.merchant,
       count(is_fraud) AS known_count,
       count(*) FILTER (is_fraud) AS fraud_count,
       avg(is_fraud::INT) AS fraud_rate
FROM {{scored_archive}} AS payment
LEFT JOIN per_merchant AS verdict
    ON verdict.merchant = payment.merchant
   AND decided_at < received_at AND received_at <= coalesce(replaced_at, 'infinity')
WHERE payment.merchant <> ''
GROUP BY ALL
