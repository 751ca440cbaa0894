SELECT message_id, text FROM {{decoded_alerts}} WHERE body IS NOT NULL
