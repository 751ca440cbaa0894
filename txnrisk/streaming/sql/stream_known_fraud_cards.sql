SELECT message_id, transaction_id, card_id, listed_at, score, score >= 1 AS already_alerted
FROM {{scored_topic}}
JOIN (
    SELECT card_id, min(labelled_at) AS listed_at FROM {{labelled_archive}} WHERE is_fraud AND card_id <> '' GROUP BY ALL
) USING (card_id)
WHERE broker_ts > listed_at
