SELECT date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (NOT late) AS on_time_count,
       count(*) FILTER (NOT late AND score >= 1) AS on_time_alerts,
       count(*) FILTER (late) AS late_count,
       count(*) FILTER (late AND score >= 1) AS late_alerts
FROM (SELECT *, received_at >= date_trunc('hour', ts) + INTERVAL 70 MINUTE AS late FROM {{scored_archive}})
WHERE ts IS NOT NULL
GROUP BY ALL
