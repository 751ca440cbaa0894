SELECT record_id, transaction_id,
       CASE WHEN is_fraud IS NULL THEN labels
            ELSE list_append(
                [tag FOR tag IN coalesce(labels, []) IF tag IS NULL OR tag NOT IN ('fraud', 'legit')],
                if(is_fraud, 'fraud', 'legit')
            )
       END AS labels,
       is_fraud, labelled_at
FROM {{labelled_archive}}
