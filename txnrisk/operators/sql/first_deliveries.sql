SELECT *
FROM {{scored_archive}}
QUALIFY coalesce(transaction_id, '') = ''
     OR row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, record_id) = 1
