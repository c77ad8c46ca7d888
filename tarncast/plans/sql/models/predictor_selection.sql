-- uses: logistic_fits(cases = cases_by_predictors)
SELECT *, aic - min(aic) OVER (PARTITION BY site_id) <= 0.000001 AS best
FROM (
    SELECT fit.site_id AS site_id, fit.wind AS uses_wind, fit.longwave AS uses_longwave, fit.high_rad AS uses_high_rad,
           n, deviance, deviance + 2 * (1 + uses_wind::INT + uses_longwave::INT + uses_high_rad::INT) AS aic
    FROM logistic_fits
    QUALIFY bool_or(fit.wind AND fit.longwave AND fit.high_rad AND status = 'ok') OVER (PARTITION BY fit.site_id)
)
