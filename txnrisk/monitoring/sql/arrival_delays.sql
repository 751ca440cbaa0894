WITH days AS (
    SELECT received_date,
           count(*) AS row_count,
           count(*) FILTER (delay IS NULL) AS no_time_count,
           count(*) FILTER (delay < 0) AS early_count,
           count(*) FILTER (delay > 600) AS late_count,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM {{scored_archive}})
    GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       delays[(50 * len(delays) + 99) // 100] AS p50_seconds,
       delays[(99 * len(delays) + 99) // 100] AS p99_seconds,
       delays[-1] AS max_seconds
FROM days
