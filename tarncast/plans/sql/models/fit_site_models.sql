-- uses: target_sites, logistic_fits(cases = daily_cases)
SELECT site_id, coalesce(n, 0) AS n, coalesce(status, 'too_few_rows') AS status,
       b[1] AS b_intercept, b[2] AS b_cumul_wind, b[3] AS b_longwave, b[4] AS b_high_rad,
       sqrt(v[1][1]) AS se_intercept, sqrt(v[2][2]) AS se_cumul_wind, sqrt(v[3][3]) AS se_longwave, sqrt(v[4][4]) AS se_high_rad,
       sigma
FROM target_sites LEFT JOIN logistic_fits ON fit = site_id
