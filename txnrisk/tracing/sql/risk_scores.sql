SELECT record_id, amount, is_high_risk_country, score FROM {{scored_archive}}
