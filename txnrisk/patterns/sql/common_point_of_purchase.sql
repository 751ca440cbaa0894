WITH uses AS (
    SELECT merchant, card_id, ts, min(ts) FILTER (is_fraud) OVER (PARTITION BY card_id) AS fraud_ts,
           ts < fraud_ts AND ts >= fraud_ts - INTERVAL 14 DAY AS exposes
    FROM {{labelled_archive}}
    WHERE ts IS NOT NULL AND card_id <> ''
)
SELECT merchant,
       count(DISTINCT card_id) AS card_count,
       count(DISTINCT card_id) FILTER (exposes) AS exposed_cards,
       exposed_cards / card_count AS exposed_share,
       min(ts) FILTER (exposes) AS first_exposure_ts,
       max(ts) FILTER (exposes) AS last_exposure_ts
FROM uses
WHERE merchant <> ''
GROUP BY merchant
HAVING exposed_cards > 0
