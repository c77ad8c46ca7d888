-- uses: daily_cases
SELECT 'all' AS fit, y, x1, x2, x3 FROM daily_cases
