-- uses: cases_by_threshold, logistic_fits(cases = cases_by_threshold)
SELECT fit.site_id AS site_id, fit.threshold AS threshold, n, n_high, deviance, b[4] AS b_high_rad,
       deviance - min(deviance) OVER (PARTITION BY fit.site_id) <= 0.000001 AS best
FROM logistic_fits JOIN (SELECT fit, sum(x3)::BIGINT AS n_high FROM cases_by_threshold GROUP BY fit) USING (fit)
WHERE status = 'ok'
