SELECT user_id, 'card ' || card_id AS instrument FROM transactions WHERE user_id <> '' AND card_id <> ''
UNION
SELECT user_id, 'device ' || device_id FROM transactions WHERE user_id <> '' AND device_id <> ''
