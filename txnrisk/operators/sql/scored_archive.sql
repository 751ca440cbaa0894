-- The archive with UTC times and days, the standard rules' parts, the score and the money spent.
SELECT *, ts::DATE AS event_date, received_at::DATE AS received_date, {{rounded_total}} AS score
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at),
           CASE WHEN amount IS NULL THEN 0 ELSE least(1, amount / 1000) END AS base_score,
           coalesce(is_high_risk_country, false)::INT AS high_risk_flag,
           coalesce(amount > 700, false)::INT AS large_amount_flag,
           base_score + 0.5::DOUBLE * high_risk_flag + 0.4::DOUBLE * large_amount_flag AS total,
           CASE WHEN amount > 0 AND isfinite(amount) THEN amount END AS spend
    FROM transactions
)
