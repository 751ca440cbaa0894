WITH RECURSIVE held AS {{holdings}},
reached(user_id, hops, nearest_source) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM {{labelled_archive}} WHERE is_fraud AND user_id <> ''
    UNION ALL
    SELECT theirs.user_id, min(hops) + 1, min(nearest_source)
    FROM reached
    JOIN held AS ours ON ours.user_id = reached.user_id
    JOIN held AS theirs ON theirs.instrument = ours.instrument
    WHERE theirs.user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY theirs.user_id
)
SELECT * FROM reached
