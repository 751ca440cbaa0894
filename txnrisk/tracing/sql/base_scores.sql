SELECT record_id, amount, base_score FROM {{scored_archive}}
