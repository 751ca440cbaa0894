WITH compared AS (
    SELECT v.*, label.is_fraud AS final,
           v.is_fraud IS NOT NULL AND EXISTS (
               SELECT 1
               FROM {{distinct_verdicts}} later
               WHERE later.transaction_id = v.transaction_id
                 AND later.is_fraud IS NOT NULL
                 AND (later.decided_at, later.verdict_id) > (v.decided_at, v.verdict_id)
           ) AS rechecked
    FROM {{distinct_verdicts}} v LEFT JOIN {{current_labels}} label USING (transaction_id)
)
SELECT origin,
       count(*) AS verdict_count,
       count(*) FILTER (is_fraud IS NULL) AS undecided_count,
       count(*) FILTER (rechecked) AS rechecked_count,
       count(*) FILTER (NOT is_fraud AND final) AS missed_frauds,
       count(*) FILTER (is_fraud AND NOT final) AS false_alarms,
       (missed_frauds + false_alarms) / nullif(rechecked_count, 0) AS overturn_rate
FROM compared
GROUP BY origin
