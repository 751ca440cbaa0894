WITH payments AS (SELECT * FROM {{first_deliveries}} WHERE isfinite(amount) AND card_id <> '')
SELECT charge.record_id, card_id, charge.ts, charge.amount,
       count(*) AS probe_count,
       min(probe.ts) AS first_probe_ts,
       charge.score >= 1 AS already_alerted
FROM payments AS charge JOIN payments AS probe USING (card_id)
WHERE charge.amount > 100 AND probe.amount > 0 AND probe.amount <= 5
  AND probe.ts < charge.ts AND probe.ts >= charge.ts - INTERVAL 10 MINUTE
GROUP BY ALL
HAVING count(*) >= 3
