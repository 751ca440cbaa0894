WITH payments AS {{scored_archive}}
SELECT kind, identifier,
       count(DISTINCT nullif(user_id, '')) AS user_count,
       count(DISTINCT nullif(card_id, '')) AS card_count,
       count(*) AS row_count,
       count(*) FILTER (score >= 1) AS alert_count,
       min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM (
    SELECT 'device' AS kind, device_id AS identifier, * FROM payments
    UNION ALL
    SELECT 'ip', ip, * FROM payments WHERE ip <> 'unknown'
)
WHERE identifier <> ''
GROUP BY kind, identifier
HAVING user_count >= 3
