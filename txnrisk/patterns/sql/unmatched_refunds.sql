WITH payments AS (
    SELECT * FROM {{first_deliveries}} WHERE ts IS NOT NULL AND card_id <> '' AND merchant <> '' AND currency <> ''
)
SELECT refund.record_id, refund.card_id, refund.merchant, refund.currency, refund.ts, -refund.amount AS refunded,
       max(purchase.spend) AS largest_purchase
FROM payments refund
LEFT JOIN payments purchase
       ON (purchase.card_id, purchase.merchant, purchase.currency) = (refund.card_id, refund.merchant, refund.currency)
      AND (purchase.ts, purchase.record_id) < (refund.ts, refund.record_id)
WHERE refund.amount < 0
GROUP BY ALL
HAVING refunded > coalesce(largest_purchase, 0)
