-- uses: daily_cases, logistic_fits(cases = daily_cases)
SELECT fit AS site_id, datetime, depth_m, y,
       1 / (1 + exp(-(b[1] + b[2] * x1 + b[3] * x2 + b[4] * x3))) AS fitted, y - fitted AS residual, sigma
FROM daily_cases JOIN logistic_fits USING (fit)
WHERE status = 'ok'
