SELECT CASE grouping(event_date, merchant) WHEN 0 THEN 'merchant' WHEN 1 THEN 'day' ELSE 'currency' END AS level,
       currency, event_date, merchant,
       count(*) AS row_count,
       count(*) FILTER (score >= 1) AS alert_count,
       coalesce(sum(spend), 0) AS spend,
       coalesce(sum(spend) FILTER (score >= 1), 0) AS alerted_spend,
       max(score) AS max_score
FROM {{scored_archive}}
GROUP BY currency, ROLLUP (event_date, merchant)
