WITH banded AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, score,
           floor(least(greatest(score, 0), 1.9)::DECIMAL(6, 3) * 10) AS score_band
    FROM {{scored_archive}}
), shares AS (
    SELECT week_start, band, count(*) AS row_count, avg((score >= 1)::INT) AS alert_rate,
           (count(*) FILTER (score_band = band) + 0.5::DOUBLE) / (count(*) + 10) AS p
    FROM (SELECT *, unnest(range(20)) AS band FROM banded)
    GROUP BY ALL
)
SELECT week_start, row_count, alert_rate, sum((p - q) * ln(p / q)) AS psi
FROM (SELECT *, arg_min(p, week_start) OVER (PARTITION BY band) AS q FROM shares)
GROUP BY ALL
