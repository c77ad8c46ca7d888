-- uses: weather_member_probabilities, training_table, logistic_fits(cases = backtest_cases)
WITH forecasts AS (
    SELECT site_id, datetime, (datetime - run_date - 1)::INT AS horizon, avg(probability) AS p
    FROM weather_member_probabilities
    WHERE run_date >= '2024-12-31' AND probability IS NOT NULL
    GROUP BY ALL
), outcomes AS (
    SELECT site_id, datetime, y, avg(y) FILTER (NOT held_out) OVER (PARTITION BY site_id) AS base,
           1 / (1 + exp(-(b[1] + b[2] * cumul_wind + b[3] * longwave + b[4] * high_rad))) AS q
    FROM training_table JOIN logistic_fits ON fit = site_id
    WHERE status = 'ok'
)
SELECT horizon, count(*) AS n, avg((p - y) ** 2) AS brier_forecast, avg((q - y) ** 2) AS brier_actual,
       avg((base - y) ** 2) AS brier_base, brier_forecast - brier_actual AS weather_cost,
       sqrt(avg((p - q) ** 2)) AS rms_shift
FROM forecasts JOIN outcomes USING (site_id, datetime)
WHERE horizon BETWEEN 0 AND 30
GROUP BY horizon
