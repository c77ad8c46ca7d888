-- uses: logistic_fits(cases = cases_by_variable)
SELECT variable, site_id, coalesce(n, 0) AS n, status IS NOT DISTINCT FROM 'ok' AS ok,
       b[1] AS b_intercept, b[2] AS b_cumul_wind, b[3] AS b_longwave, b[4] AS b_high_rad, sigma
FROM (SELECT DISTINCT variable, site_id FROM observations WHERE variable IN ('Bloom_binary_mean', 'Low_oxygen_binary'))
LEFT JOIN logistic_fits ON fit.variable = variable AND fit.site_id = site_id
