WITH matched AS (
    SELECT record_id, rule_set_id, alert_threshold,
           CASE WHEN rule_set_id IS NULL THEN payment.total
                ELSE if(amount IS NULL, 0, least(base_cap, amount / amount_scale))
                     + risk_weight * high_risk_flag + if(amount > large_above, large_weight, 0)
           END AS total
    FROM {{scored_archive}} AS payment
    LEFT JOIN rule_sets ON amount_scale > 0 AND epoch_us(valid_from) <= epoch_us(coalesce(ts, received_at))
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY valid_from DESC, rule_set_id DESC) = 1
)
SELECT record_id, rule_set_id, {{rounded_total}} AS score, score >= coalesce(alert_threshold, 1) AS is_alert
FROM matched
