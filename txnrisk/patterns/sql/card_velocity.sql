SELECT record_id, card_id, ts,
       count(*) OVER (card RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS count_1h,
       count(*) OVER (card RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS count_24h,
       coalesce(sum(spend) OVER (card RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW), 0) AS spend_24h,
       (epoch_us(ts) - max(epoch_us(ts)) OVER (card RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6
           AS seconds_since_previous
FROM {{first_deliveries}}
WHERE ts IS NOT NULL AND card_id <> ''
WINDOW card AS (PARTITION BY card_id ORDER BY epoch_us(ts))
