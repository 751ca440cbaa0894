SELECT message_id, broker_ts, ts FROM {{decoded_messages}}
