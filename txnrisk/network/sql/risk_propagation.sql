WITH RECURSIVE held AS {{holdings}},
users AS (
    SELECT user_id, coalesce(bool_or(is_fraud), false) AS is_source
    FROM {{labelled_archive}}
    WHERE user_id <> ''
    GROUP BY ALL
), spread(step, user_id, risk) AS (
    SELECT 0, user_id, is_source::DOUBLE FROM users
    UNION ALL
    SELECT step + 1, user_id, 0.15 * is_source::DOUBLE + 0.85 * avg(value)
    FROM (SELECT step, instrument, avg(risk) AS value FROM spread JOIN held USING (user_id) GROUP BY ALL)
    JOIN held USING (instrument)
    JOIN users USING (user_id)
    WHERE step < 10
    GROUP BY step, user_id, is_source
)
SELECT user_id, is_source, coalesce(risk, is_source::DOUBLE) AS risk
FROM users LEFT JOIN (SELECT * FROM spread WHERE step = 10) USING (user_id)
