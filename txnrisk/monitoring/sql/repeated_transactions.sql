SELECT transaction_id,
       count(*) AS deliveries,
       count(DISTINCT (ts, user_id, card_id, amount, currency, merchant, device_id, ip, is_high_risk_country))
           AS versions,
       min(received_at) AS first_received,
       max(received_at) AS last_received,
       min(score) AS min_score,
       max(score) AS max_score,
       min(score) < 1 AND max(score) >= 1 AS alert_differs
FROM {{scored_archive}}
WHERE transaction_id <> ''
GROUP BY transaction_id
HAVING count(*) > 1
