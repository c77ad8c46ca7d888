-- uses: forecast_weather, logistic_fits(cases = backtest_cases)
SELECT site_id, run_date, datetime, driver_member,
       1 / (1 + exp(-(b[1] + b[2] * cumul_wind + b[3] * longwave + b[4] * high_rad))) AS probability
FROM forecast_weather JOIN logistic_fits ON fit = site_id
WHERE status = 'ok'
