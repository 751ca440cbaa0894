SELECT transaction_id, verdict_id, is_fraud, origin, decided_at,
       min(decided_at) OVER payment AS first_decided_at,
       count(DISTINCT is_fraud) OVER payment = 2 AS disputed
FROM {{distinct_verdicts}}
WHERE is_fraud IS NOT NULL
WINDOW payment AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (payment ORDER BY decided_at DESC, verdict_id DESC) = 1
