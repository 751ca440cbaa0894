-- The closest rising curve by its max-min formula: over all runs of scores around a score, the greatest lower end
-- of the least mean.
WITH scores AS (
    SELECT score, count(*) AS labelled_count, count(*) FILTER (is_fraud) AS fraud_count,
           sum(labelled_count) OVER (ORDER BY score) AS rows_through,
           sum(fraud_count) OVER (ORDER BY score) AS frauds_through
    FROM {{labelled_archive}}
    WHERE is_fraud IS NOT NULL
    GROUP BY score
), runs AS (
    SELECT last.score, last.labelled_count, last.fraud_count,
           min((last.frauds_through - first.frauds_through + first.fraud_count)
               / (last.rows_through - first.rows_through + first.labelled_count))
           OVER (PARTITION BY first.score ORDER BY last.score DESC) AS least_mean
    FROM scores AS first JOIN scores AS last ON first.score <= last.score
)
SELECT TRY_CAST(round(score * 1000) AS BIGINT) AS score_milli, labelled_count, fraud_count,
       max(least_mean) AS fraud_probability
FROM runs
GROUP BY score, labelled_count, fraud_count
