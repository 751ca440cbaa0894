-- Leaves out run_number, which depends on timing.
SELECT message_id, transaction_id, score, score >= 1 AS alerted FROM {{scored_topic}}
