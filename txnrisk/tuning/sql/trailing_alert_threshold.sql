WITH payments AS {{scored_archive}},
days AS (
    SELECT currency, received_date, list(score) AS scores FROM payments GROUP BY ALL
), with_history AS (
    SELECT *, (
        SELECT list(score ORDER BY score)
        FROM payments AS past
        WHERE past.currency IS NOT DISTINCT FROM days.currency
          AND days.received_date - past.received_date BETWEEN 1 AND 7
    ) AS history
    FROM days
), with_threshold AS (
    SELECT *, coalesce(history[(95 * len(history) + 99) // 100], 1) AS threshold FROM with_history
)
SELECT currency, received_date, coalesce(len(history), 0) AS history_count, threshold,
       len(scores) AS row_count,
       len([score FOR score IN scores IF score >= threshold]) AS trailing_alerts,
       len([score FOR score IN scores IF score >= 1]) AS standard_alerts
FROM with_threshold
