SELECT user_id,
       count(*) AS row_count,
       count(*) FILTER (score >= 1) AS alert_count,
       max(score) AS max_score,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       last(device_id ORDER BY ts, record_id) FILTER (ts IS NOT NULL AND device_id <> '') AS last_device_id
FROM {{scored_archive}}
WHERE user_id <> ''
GROUP BY user_id
