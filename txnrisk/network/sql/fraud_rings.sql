-- Every user repeatedly takes the least name among their neighbours, until none changes.
WITH RECURSIVE held AS {{holdings}},
users AS (
    SELECT user_id, bool_or(is_fraud) AS has_fraud FROM {{labelled_archive}} WHERE user_id <> '' GROUP BY ALL
), rings(user_id, ring_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM users
    UNION ALL
    SELECT theirs.user_id, min(changed.ring_id)
    FROM rings AS changed
    JOIN held AS ours ON ours.user_id = changed.user_id
    JOIN held AS theirs ON theirs.instrument = ours.instrument
    JOIN recurring.rings AS so_far ON so_far.user_id = theirs.user_id AND changed.ring_id < so_far.ring_id
    GROUP BY theirs.user_id
)
SELECT user_id, ring_id, count(*) OVER ring AS ring_size, count(*) FILTER (has_fraud) OVER ring AS ring_fraud_users
FROM users JOIN rings USING (user_id)
WINDOW ring AS (PARTITION BY ring_id)
