WITH history AS (
    SELECT *, user_id <> '' AND device_id <> '' AS has_device,
           min(received_at) OVER (PARTITION BY user_id, device_id) AS device_since,
           min(received_at) FILTER (device_id <> '') OVER (PARTITION BY user_id) AS user_since
    FROM {{scored_archive}}
), banded AS (
    SELECT date_trunc('week', received_date)::DATE AS week_start,
           unnest(['amount', 'hour', 'country', 'currency', 'merchant', 'device']) AS feature,
           unnest([11, 13, 2, 5, 65, 4]) AS band_count,
           unnest([
               CASE WHEN isfinite(amount)
                    THEN 1 + len([l FOR l IN [0, 5, 20, 100, 250, 500, 700, 1000, 2000] IF amount > l]) ELSE 0 END,
               coalesce(hour(ts) // 2 + 1, 0),
               high_risk_flag,
               coalesce(list_position(['USD', 'EUR', 'GBP', 'EGP'], currency), 0),
               if(merchant <> '', ('0x' || md5(lower(regexp_extract(merchant, '\pL+')))[:2])::INT % 64 + 1, 0),
               CASE WHEN has_device IS NOT TRUE THEN 0
                    WHEN received_at >= device_since + INTERVAL 1 DAY THEN 1
                    ELSE if(device_since = user_since, 2, 3) END
           ]) AS band
    FROM history
), all_bands AS (
    SELECT week_start, feature, band_count, count(*) AS row_count, unnest(range(band_count)) AS band
    FROM banded
    GROUP BY week_start, feature, band_count
), shares AS (
    SELECT week_start, feature, row_count,
           (count(banded.band_count) + 0.5::DOUBLE) / (row_count + all_bands.band_count / 2) AS p,
           first_value(p) OVER (PARTITION BY feature, band ORDER BY week_start) AS q
    FROM all_bands LEFT JOIN banded USING (week_start, feature, band)
    GROUP BY week_start, feature, band, row_count, all_bands.band_count
)
SELECT week_start, feature, row_count, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
