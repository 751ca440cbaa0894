WITH cases AS (
    SELECT min(queued_at) AS opened_at,
           CASE WHEN count(decided_at) > 0 THEN greatest(min(queued_at), min(decided_at)) END AS closed_at
    FROM {{queue_lines}}
    LEFT JOIN {{distinct_verdicts}} ON transaction_id = tx_id AND is_fraud IS NOT NULL
    WHERE tx_id IS NOT NULL
    GROUP BY tx_id
), days AS (
    SELECT unnest(generate_series(min(opened_at)::DATE, max(greatest(opened_at, closed_at))::DATE, INTERVAL 1 DAY))::DATE
           AS queue_date
    FROM cases
)
SELECT queue_date,
       count(*) FILTER (opened_at::DATE = queue_date) AS opened,
       count(*) FILTER (closed_at::DATE = queue_date) AS closed,
       count(*) FILTER (closed_at IS NULL OR closed_at::DATE > queue_date) AS backlog,
       avg((epoch_us(closed_at) - epoch_us(opened_at)) / 3600e6) FILTER (closed_at::DATE = queue_date)
           AS mean_hours_to_close
FROM days JOIN cases ON opened_at::DATE <= queue_date
GROUP BY queue_date
