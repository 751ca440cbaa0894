SELECT message_id, broker_ts, '2025-11-01 12:00:00' AS queued_at FROM {{decoded_alerts}} WHERE body IS NOT NULL
