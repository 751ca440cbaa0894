SELECT message_id, transaction_id, score, (score >= 1)::BIGINT AS times_alerted FROM {{scored_topic}}
