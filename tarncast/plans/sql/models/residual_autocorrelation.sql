-- uses: fitted_residuals
WITH days AS (SELECT site_id, datetime, avg(residual) AS residual FROM fitted_residuals GROUP BY ALL)
SELECT site_id, (later.datetime - earlier.datetime)::INT AS lag_days, count(*) AS n_pairs,
       nullif(corr(later.residual, earlier.residual), 'NaN') AS correlation
FROM days AS later JOIN days AS earlier USING (site_id)
WHERE lag_days IN (1, 2, 7, 14, 28)
GROUP BY site_id, lag_days
