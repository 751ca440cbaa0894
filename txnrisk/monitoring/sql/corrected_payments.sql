WITH archived AS (
    FROM {{scored_archive}}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, record_id DESC) = 1
), sent AS (
    FROM {{scored_topic}}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY broker_ts DESC, message_id DESC) = 1
)
SELECT transaction_id, record_id, message_id,
       concat_ws(',',
           if(a.ts IS DISTINCT FROM s.ts, 'ts', NULL),
           if(a.user_id IS DISTINCT FROM s.user_id, 'user_id', NULL),
           if(a.card_id IS DISTINCT FROM s.card_id, 'card_id', NULL),
           if(a.amount IS DISTINCT FROM s.amount, 'amount', NULL),
           if(a.currency IS DISTINCT FROM s.currency, 'currency', NULL),
           if(a.merchant IS DISTINCT FROM s.merchant, 'merchant', NULL),
           if(a.device_id IS DISTINCT FROM s.device_id, 'device_id', NULL),
           if(a.ip IS DISTINCT FROM s.ip, 'ip', NULL),
           if(a.is_high_risk_country IS DISTINCT FROM s.is_high_risk_country, 'is_high_risk_country', NULL)
       ) AS changed_fields,
       a.score AS archived_score, s.score AS corrected_score, (a.score >= 1) <> (s.score >= 1) AS alert_changed
FROM archived a JOIN sent s USING (transaction_id)
WHERE transaction_id <> '' AND changed_fields <> ''
