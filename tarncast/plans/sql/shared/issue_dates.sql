-- The backtest's 53 weekly issue dates.
SELECT DATE '2025-01-01' + 7 * week::INT AS reference_datetime FROM range(53) AS weeks(week)
