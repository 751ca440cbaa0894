-- The unescaped queue file. `f` holds a line's fields unless it is broken.
SELECT queue_line,
       CASE WHEN f IS NULL THEN 'broken' WHEN len(f) = 8 THEN 'ok' ELSE 'repaired' END AS status,
       f[1]::TIMESTAMP AS queued_at,
       nullif(f[2], '') AS tx_id,
       nullif(f[3], '') AS user_id,
       nullif(f[4], '') AS card_id,
       CASE WHEN regexp_full_match(f[5], '[0-9.eE+-]+') THEN TRY_CAST(f[5] AS DOUBLE) END AS amount,
       nullif(f[6], '') AS currency,
       nullif(array_to_string(f[7:-2], ','), '') AS merchant,
       CASE WHEN regexp_full_match(f[-1], '[0-9.eE+-]+') THEN TRY_CAST(f[-1] AS DOUBLE) END AS score
FROM (
    SELECT queue_line,
           string_split(queue_line, ',') AS fields,
           strftime(TRY_CAST(fields[1] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = fields[1] AS is_dated,
           CASE WHEN len(fields) >= 8 AND is_dated THEN fields END AS f
    FROM label_queue
)
