WITH covered AS (
    SELECT broker_ts, score, (
        SELECT count(*)
        FROM scorer_runs
        WHERE epoch_us(broker_ts) >= epoch_us(started_at)
          AND (run_seconds IS NULL OR epoch_us(broker_ts) < epoch_us(started_at) + run_seconds::BIGINT * 1000000)
    ) AS runs
    FROM {{scored_topic}}
)
SELECT date_trunc('hour', broker_ts) AS hour_start,
       count(*) AS message_count,
       count(*) FILTER (runs = 0) AS missed_count,
       count(*) FILTER (runs > 1) AS overlap_count,
       count(*) FILTER (runs = 0 AND score >= 1) AS missed_alerts
FROM covered
GROUP BY ALL
