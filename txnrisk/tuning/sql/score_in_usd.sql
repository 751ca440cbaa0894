WITH converted AS (
    SELECT record_id, score,
           if(upper(trim(payment.currency)) = 'USD', 1, usd_per_unit) AS usd_rate,
           amount * usd_rate AS amount_usd,
           if(amount_usd IS NULL, 0, least(1, amount_usd / 1000))
           + 0.5::DOUBLE * high_risk_flag + if(amount_usd > 700, 0.4, 0)::DOUBLE AS total
    FROM {{scored_archive}} AS payment
    LEFT JOIN fx_rates AS rate
        ON upper(trim(rate.currency)) = upper(trim(payment.currency)) AND usd_per_unit > 0 AND rate_date <= event_date
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY rate_date DESC, rate_id DESC) = 1
)
SELECT record_id, usd_rate, amount_usd, score,
       CASE WHEN usd_rate IS NOT NULL THEN {{rounded_total}} END AS usd_score,
       (score >= 1) <> (usd_score >= 1) AS alert_changed
FROM converted
