WITH traits AS (
    SELECT nullif(merchant, '') AS merchant, nullif(currency, '') AS currency, nullif(device_id, '') AS device_id,
           is_high_risk_country, list_max([step FOR step IN [0, 10, 100, 500] IF step <= amount]) AS amount_from,
           (hour(ts) // 6 * 6)::INT AS hour_from, is_fraud
    FROM {{labelled_archive}}
    WHERE score < 1
), good AS (
    SELECT merchant, currency, device_id, is_high_risk_country, amount_from, hour_from,
           count(*) AS extra_alerts, count(is_fraud) AS labelled_count, count(*) FILTER (is_fraud) AS fraud_count,
           fraud_count / labelled_count AS rule_precision,
           grouping(merchant, currency, device_id, is_high_risk_country, amount_from, hour_from) AS left_open
    FROM traits
    GROUP BY CUBE (merchant, currency, device_id, is_high_risk_country, amount_from, hour_from)
    HAVING fraud_count >= 5 AND rule_precision >= 0.5
       AND (grouping(merchant) = 1 OR merchant IS NOT NULL)
       AND (grouping(currency) = 1 OR currency IS NOT NULL)
       AND (grouping(device_id) = 1 OR device_id IS NOT NULL)
       AND (grouping(is_high_risk_country) = 1 OR is_high_risk_country IS NOT NULL)
       AND (grouping(amount_from) = 1 OR amount_from IS NOT NULL)
       AND (grouping(hour_from) = 1 OR hour_from IS NOT NULL)
)
SELECT * EXCLUDE (left_open)
FROM good rule
WHERE left_open < 63 AND NOT EXISTS (
    SELECT 1
    FROM good part
    WHERE part.left_open NOT IN (63, rule.left_open)
      AND (part.merchant IS NULL OR part.merchant = rule.merchant)
      AND (part.currency IS NULL OR part.currency = rule.currency)
      AND (part.device_id IS NULL OR part.device_id = rule.device_id)
      AND (part.is_high_risk_country IS NULL OR part.is_high_risk_country = rule.is_high_risk_country)
      AND (part.amount_from IS NULL OR part.amount_from = rule.amount_from)
      AND (part.hour_from IS NULL OR part.hour_from = rule.hour_from)
)
