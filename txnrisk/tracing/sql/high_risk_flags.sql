SELECT record_id, is_high_risk_country, high_risk_flag FROM {{scored_archive}}
