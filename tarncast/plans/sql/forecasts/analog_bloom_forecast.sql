-- uses: training_table, forecast_weather
WITH record AS (
    SELECT site_id, datetime AS past_day, cumul_wind AS x1, longwave AS x2, shortwave AS x3, avg(y) AS rate
    FROM training_table WHERE NOT held_out GROUP BY ALL
), scales AS (
    SELECT site_id,
           if(max(x1) - min(x1) >= 1e-6, 1 / stddev_samp(x1), 0) AS w1,
           if(max(x2) - min(x2) >= 1e-6, 1 / stddev_samp(x2), 0) AS w2,
           if(max(x3) - min(x3) >= 1e-6, 1 / stddev_samp(x3), 0) AS w3
    FROM record GROUP BY site_id HAVING count(*) >= 25
), distances AS (
    SELECT site_id, run_date + 1 AS reference_datetime, datetime, driver_member, past_day, rate,
           sqrt(((cumul_wind - x1) * w1) ** 2 + ((longwave - x2) * w2) ** 2 + ((shortwave - x3) * w3) ** 2) AS distance
    FROM forecast_weather JOIN scales USING (site_id) JOIN record USING (site_id)
    WHERE datetime - run_date BETWEEN 2 AND 31 AND cumul_wind + longwave + shortwave IS NOT NULL
), analogs AS (
    FROM distances
    QUALIFY row_number() OVER (
        PARTITION BY site_id, reference_datetime, datetime, driver_member ORDER BY round(distance, 9), past_day
    ) <= 25
)
SELECT site_id, reference_datetime, datetime, count(DISTINCT driver_member) AS n_driver_members,
       avg(rate) AS prediction, avg(distance) AS mean_distance
FROM analogs
GROUP BY ALL
