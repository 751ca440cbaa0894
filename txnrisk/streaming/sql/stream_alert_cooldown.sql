-- Walks through each card's alerts one by one, carrying the last one sent.
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT record_id, card_id, score, received_at,
           if(card_id <> '', row_number() OVER (PARTITION BY card_id ORDER BY received_at, record_id), 1) AS number
    FROM {{scored_archive}}
    WHERE score >= 1
), walk AS (
    SELECT *, record_id AS sent_record_id, received_at AS sent_at FROM alerts WHERE number = 1
    UNION ALL
    SELECT alerts.*,
           if(alerts.received_at >= sent_at + INTERVAL 1 HOUR, alerts.record_id, sent_record_id),
           if(alerts.received_at >= sent_at + INTERVAL 1 HOUR, alerts.received_at, sent_at)
    FROM walk JOIN alerts ON alerts.card_id = walk.card_id AND alerts.number = walk.number + 1
)
SELECT record_id, card_id, score, record_id = sent_record_id AS sent, sent_record_id FROM walk
