SELECT transaction_id, is_fraud, decided_at AS labelled_at
FROM {{distinct_verdicts}}
WHERE is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, verdict_id DESC) = 1
