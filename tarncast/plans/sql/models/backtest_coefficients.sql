-- uses: logistic_fits(cases = backtest_cases)
SELECT fit AS site_id, ['intercept', 'cumul_wind', 'longwave', 'high_rad'][i] AS term, n,
       b[i] AS estimate, sqrt(v[i][i]) AS std_error, round_even(b[i], 2) AS rounded
FROM (SELECT *, unnest([1, 2, 3, 4]) AS i FROM logistic_fits WHERE status = 'ok')
