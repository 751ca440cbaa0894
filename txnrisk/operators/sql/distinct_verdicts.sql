SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(decided_at)) AS decided_at) FROM verdicts
