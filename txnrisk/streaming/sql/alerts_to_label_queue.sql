-- Leaves out queued_at, the processing time.
SELECT * EXCLUDE (message_id) FROM {{alert_fields}}
