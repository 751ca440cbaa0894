SELECT * FROM {{alert_fields}}
