SELECT topic_partition, date_trunc('hour', broker_ts) AS hour_start, count(*) AS message_count,
       count(*) FILTER (amount IS NULL) AS no_amount_count, count(*) FILTER (score >= 1) AS alert_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       max(epoch_us(broker_ts) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM {{scored_topic}}
GROUP BY ALL
