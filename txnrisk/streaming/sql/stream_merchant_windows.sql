SELECT merchant, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(minutes_back) AS window_start,
       count(*) AS row_count,
       count(*) FILTER (score >= 1) AS alert_count,
       avg((score >= 1)::INT) AS alert_rate,
       max(score) AS max_score
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {{scored_archive}})
WHERE ts IS NOT NULL AND merchant <> ''
GROUP BY merchant, window_start
HAVING alert_count > 0
