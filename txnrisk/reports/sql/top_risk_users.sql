SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, max(score) DESC, user_id)::INT AS place,
       user_id,
       count(*) AS alert_count,
       max(score) AS max_score,
       count(DISTINCT nullif(card_id, '')) AS card_count
FROM {{scored_archive}}
WHERE score >= 1 AND ts IS NOT NULL AND user_id <> ''
GROUP BY event_date, user_id
QUALIFY place <= 10
