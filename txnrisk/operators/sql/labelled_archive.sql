SELECT * FROM {{scored_archive}} LEFT JOIN {{current_labels}} USING (transaction_id)
