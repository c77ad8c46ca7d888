-- uses: training_table, needed_cells
WITH ranges AS (
    SELECT site_id, predictor, min(value) AS training_min, max(value) AS training_max
    FROM (
        SELECT site_id, unnest(['cumul_wind', 'longwave', 'high_rad']) AS predictor, unnest([cumul_wind, longwave, high_rad]) AS value
        FROM training_table WHERE datetime >= '2022-07-06'
    )
    GROUP BY site_id, predictor
)
SELECT site_id, predictor, training_min, training_max, count(value) AS n_values,
       count(*) FILTER (value < training_min) AS n_below, count(*) FILTER (value > training_max) AS n_above
FROM (
    SELECT site_id, unnest(['cumul_wind', 'longwave', 'high_rad']) AS predictor, unnest([cumul_wind, longwave, high_rad]) AS value
    FROM needed_cells WHERE run_date = '2026-01-31'
)
JOIN ranges USING (site_id, predictor)
GROUP BY ALL
