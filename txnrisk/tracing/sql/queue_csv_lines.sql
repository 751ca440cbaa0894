SELECT message_id,
       array_to_string([
           if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field)
           FOR field IN ['2025-11-01 12:00:00', tx_id, user_id, card_id, amount, currency, merchant, score]
       ], ',') AS line
FROM {{alert_fields}}
