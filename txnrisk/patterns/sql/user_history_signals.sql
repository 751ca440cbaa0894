SELECT record_id, user_id,
       count(*) OVER history AS prior_count,
       avg(spend) OVER history AS prior_mean,
       spend / prior_mean AS amount_ratio,
       CASE WHEN device_id <> ''
            THEN row_number() OVER (PARTITION BY user_id, device_id ORDER BY received_at, record_id) = 1
       END AS new_device,
       CASE WHEN ip <> ''
            THEN row_number() OVER (PARTITION BY user_id, ip ORDER BY received_at, record_id) = 1
       END AS new_ip
FROM {{first_deliveries}}
WHERE user_id <> ''
WINDOW history AS (
    PARTITION BY user_id ORDER BY received_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
