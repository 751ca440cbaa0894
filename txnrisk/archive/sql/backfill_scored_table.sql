SELECT record_id, transaction_id, event_date, large_above, {{rounded_total}} AS score
FROM (
    SELECT * EXCLUDE (total, score),
           if(event_date BETWEEN '2025-10-01' AND '2025-10-07', 600, 700)::DOUBLE AS large_above,
           base_score + 0.5::DOUBLE * high_risk_flag + if(amount > large_above, 0.4, 0)::DOUBLE AS total
    FROM {{scored_archive}}
)
