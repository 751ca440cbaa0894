-- The area under the curve by the rank-sum formula, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, score, is_fraud,
           rank() OVER (PARTITION BY week_start ORDER BY score)
           + (count(*) OVER (PARTITION BY week_start, score) - 1) / 2 AS mean_rank
    FROM {{labelled_archive}}
    WHERE is_fraud IS NOT NULL
)
SELECT week_start,
       count(*) FILTER (is_fraud) AS fraud_count,
       count(*) FILTER (NOT is_fraud) AS legit_count,
       (sum(mean_rank) FILTER (is_fraud) - fraud_count * (fraud_count + 1) / 2)
       / nullif(fraud_count * legit_count, 0) AS auc,
       avg(is_fraud::INT) FILTER (score >= 1) AS alert_precision,
       avg((score >= 1)::INT) FILTER (is_fraud) AS alert_recall
FROM ranked
GROUP BY week_start
