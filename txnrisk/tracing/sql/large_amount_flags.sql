SELECT record_id, amount, large_amount_flag FROM {{scored_archive}}
