-- uses: training_table, logistic_fits(cases = cases_by_cutoff)
WITH fits AS (SELECT fit.site_id AS site_id, fit.cutoff AS cutoff, n AS n_train, b FROM logistic_fits WHERE status = 'ok')
SELECT site_id, cutoff, n_train, count(*) AS n_test,
       avg((y - 1 / (1 + exp(-(b[1] + b[2] * cumul_wind + b[3] * longwave + b[4] * high_rad)))) ** 2) AS brier,
       avg((y - 1 / (1 + exp(-(f[1] + f[2] * cumul_wind + f[3] * longwave + f[4] * high_rad)))) ** 2) AS frozen_brier
FROM fits
JOIN training_table USING (site_id)
LEFT JOIN (SELECT site_id, b AS f FROM fits WHERE cutoff = '2025-01-01') USING (site_id)
WHERE date_trunc('month', datetime) = cutoff
GROUP BY site_id, cutoff, n_train
