-- uses: logistic_fits(cases = pooled_cases)
SELECT term, coalesce(n, 0) AS n, b[i] AS estimate, sqrt(v[i][i]) AS std_error, deviance
FROM (VALUES (1, 'intercept'), (2, 'cumul_wind'), (3, 'longwave'), (4, 'high_rad')) AS terms(i, term)
LEFT JOIN logistic_fits ON true
