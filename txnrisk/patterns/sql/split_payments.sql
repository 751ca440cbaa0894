WITH pieces AS (
    SELECT card_id, merchant, currency, ts, round(amount::VARCHAR::DECIMAL(38, 24), 2) * 100 AS cents,
           ts > lag(ts) OVER (PARTITION BY card_id, merchant, currency ORDER BY ts) + INTERVAL 30 MINUTE AS after_gap
    FROM {{first_deliveries}}
    WHERE ts IS NOT NULL AND spend <= 700 AND card_id <> '' AND merchant <> '' AND currency <> ''
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY card_id, merchant, currency ORDER BY ts) AS series
    FROM pieces
)
SELECT card_id, merchant, currency, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS piece_count,
       sum(cents)::BIGINT AS total_cents
FROM numbered
GROUP BY card_id, merchant, currency, series
HAVING total_cents > 70000
