SELECT *,
       CASE WHEN amount IS NULL THEN 0 ELSE least(1, amount / 1000) END AS base_score,
       coalesce(is_high_risk_country, false)::INT AS high_risk_flag,
       coalesce(amount > 700, false)::INT AS large_amount_flag,
       base_score + 0.5::DOUBLE * high_risk_flag + 0.4::DOUBLE * large_amount_flag AS total,
       {{rounded_total}} AS score
FROM {{decoded_messages}}
