-- uses: fit_site_models, needed_cells
SELECT site_id, DATE '2026-02-01' AS reference_datetime,
       CASE WHEN site_id IN ('', 'NA') THEN 'unusable_site_id'
            WHEN status <> 'ok' THEN status
            WHEN n_cells IS NULL THEN 'no_weather_run'
            WHEN n_cells < 961 THEN 'incomplete_weather_run'
       END AS reason
FROM fit_site_models
LEFT JOIN (SELECT site_id, count(*) AS n_cells FROM needed_cells WHERE run_date = '2026-01-31' GROUP BY site_id) USING (site_id)
WHERE reason IS NOT NULL
