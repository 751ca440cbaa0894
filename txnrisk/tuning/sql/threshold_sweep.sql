SELECT DISTINCT
       TRY_CAST(round(score * 1000) AS BIGINT) AS threshold_milli,
       count(*) OVER at_least AS alert_count,
       count(*) FILTER (is_fraud) OVER at_least AS fraud_alerts,
       count(*) FILTER (NOT is_fraud) OVER at_least AS legit_alerts,
       fraud_alerts / nullif(fraud_alerts + legit_alerts, 0) AS alert_precision,
       fraud_alerts / nullif(count(*) FILTER (is_fraud) OVER (), 0) AS alert_recall
FROM {{labelled_archive}}
WINDOW at_least AS (ORDER BY score DESC)
