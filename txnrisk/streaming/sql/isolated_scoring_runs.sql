-- Leaves out run_id, which is new for every run.
SELECT unnest([1, 2]) AS run_number, message_id, transaction_id, score FROM {{scored_topic}}
