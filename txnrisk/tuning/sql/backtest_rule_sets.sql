WITH tried AS (
    SELECT rule_set_id, is_fraud, alert_threshold, score >= 1 AS standard,
           if(amount IS NULL, 0, least(base_cap, amount / amount_scale))
           + risk_weight * high_risk_flag + if(amount > large_above, large_weight, 0) AS total
    FROM {{labelled_archive}} JOIN rule_sets ON amount_scale > 0
)
SELECT rule_set_id, rule_name,
       count(*) FILTER (alerts) AS alert_count,
       count(*) FILTER (alerts AND NOT standard) AS gained,
       count(*) FILTER (standard AND NOT alerts) AS lost,
       count(*) FILTER (alerts AND is_fraud) AS fraud_alerts,
       count(*) FILTER (alerts AND NOT is_fraud) AS legit_alerts,
       count(*) FILTER (is_fraud AND NOT alerts) AS missed_frauds
FROM rule_sets
LEFT JOIN (SELECT *, {{rounded_total}} >= alert_threshold AS alerts FROM tried) USING (rule_set_id)
WHERE amount_scale > 0
GROUP BY ALL
