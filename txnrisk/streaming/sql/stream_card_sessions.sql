WITH payments AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY card_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_gap
    FROM {{scored_archive}}
    WHERE ts IS NOT NULL AND card_id <> ''
)
SELECT card_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS row_count,
       count(*) FILTER (score >= 1) AS alert_count, coalesce(sum(spend), 0) AS spend
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY card_id ORDER BY ts) AS session FROM payments)
GROUP BY card_id, session
