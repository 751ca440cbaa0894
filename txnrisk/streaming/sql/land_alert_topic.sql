SELECT message_id, topic_partition, topic_offset, broker_ts, text FROM {{decoded_alerts}}
