SELECT message_id, text FROM {{decoded_messages}}
