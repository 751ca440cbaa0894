WITH offsets AS (
    SELECT topic, topic_partition, topic_offset,
           make_timestamp(epoch_us(min(broker_ts))) AS earliest, make_timestamp(epoch_us(max(broker_ts))) AS latest
    FROM (SELECT 'raw' AS topic, * FROM raw_messages UNION ALL SELECT 'alerts', * FROM alert_messages)
    GROUP BY ALL
)
SELECT topic, topic_partition,
       topic_offset + 1 AS gap_start,
       lead(topic_offset) OVER next - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_count,
       latest AS before_ts,
       lead(earliest) OVER next AS after_ts
FROM offsets
WINDOW next AS (PARTITION BY topic, topic_partition ORDER BY topic_offset)
QUALIFY missing_count > 0
