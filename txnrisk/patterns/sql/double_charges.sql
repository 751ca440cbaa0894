SELECT record_id, lag(record_id) OVER alike AS previous_record_id, card_id, merchant, currency, amount,
       (epoch_us(ts) - epoch_us(lag(ts) OVER alike)) / 1e6 AS gap_seconds
FROM {{first_deliveries}}
WHERE ts IS NOT NULL AND spend IS NOT NULL
  AND transaction_id <> '' AND card_id <> '' AND merchant <> '' AND currency <> ''
WINDOW alike AS (PARTITION BY card_id, merchant, currency, amount ORDER BY ts, record_id)
QUALIFY gap_seconds <= 60
