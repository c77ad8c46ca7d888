-- uses: backtest_cases
SELECT {'site_id': fit, 'wind': subset & 1 > 0, 'longwave': subset & 2 > 0, 'high_rad': subset & 4 > 0} AS fit, y,
       CASE WHEN subset & 1 > 0 THEN x1 END AS x1,
       CASE WHEN subset & 2 > 0 THEN x2 END AS x2,
       CASE WHEN subset & 4 > 0 THEN x3 END AS x3
FROM (SELECT *, unnest(range(8)) AS subset FROM backtest_cases)
