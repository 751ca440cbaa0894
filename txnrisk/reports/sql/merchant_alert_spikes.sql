WITH days AS (
    SELECT merchant, received_date, count(*) AS row_count, count(*) FILTER (score >= 1) AS alert_count
    FROM {{scored_archive}}
    WHERE merchant <> ''
    GROUP BY ALL
), compared AS (
    SELECT today.*, (sum(earlier.alert_count) + 1) / (sum(earlier.row_count) + 2) AS usual_rate
    FROM days today JOIN days earlier USING (merchant)
    WHERE today.alert_count > 0 AND today.received_date - earlier.received_date BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT *,
       (alert_count - row_count * usual_rate) / sqrt(row_count * usual_rate * (1 - usual_rate)) AS deviations,
       deviations >= 3 AND alert_count >= 5 AS is_spike
FROM compared
