WITH meant AS (
    SELECT message_id, transaction_id, score,
           CASE WHEN regexp_full_match(body ->> 'amount', '[0-9.eE+-]+')
                THEN TRY_CAST(body ->> 'amount' AS DOUBLE) END AS meant_amount,
           coalesce(lower(body ->> 'is_high_risk_country') IN ('true', '1'), false) AS meant_high_risk,
           CASE WHEN meant_amount IS NULL THEN 0 ELSE least(1, meant_amount / 1000) END
               + 0.5::DOUBLE * meant_high_risk::INT + 0.4::DOUBLE * coalesce(meant_amount > 700, false)::INT AS total
    FROM {{scored_topic}}
)
SELECT message_id, transaction_id, meant_amount, meant_high_risk, score, meant_score,
       score < 1 AND meant_score >= 1 AS alert_lost
FROM (SELECT *, {{rounded_total}} AS meant_score FROM meant)
WHERE meant_score <> score
