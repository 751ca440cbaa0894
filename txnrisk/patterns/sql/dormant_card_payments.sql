SELECT record_id, card_id, ts, lag(ts) OVER (PARTITION BY card_id ORDER BY ts, record_id) AS previous_ts,
       amount, score >= 1 AS already_alerted
FROM {{first_deliveries}}
WHERE ts IS NOT NULL AND card_id <> ''
QUALIFY ts >= previous_ts + INTERVAL 14 DAYS
