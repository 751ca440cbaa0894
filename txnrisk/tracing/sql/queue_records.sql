SELECT message_id, '2025-11-01 12:00:00' AS queued_at, * EXCLUDE (message_id) FROM {{alert_fields}}
