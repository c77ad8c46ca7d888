-- uses: forecast_weather
-- The days and members of each run that the next day's forecast uses.
SELECT *, (datetime - run_date - 1)::INT AS horizon, (cumul_wind + longwave + high_rad) IS NOT NULL AS usable
FROM forecast_weather
WHERE datetime - run_date BETWEEN 1 AND 31 AND driver_member BETWEEN 0 AND 30
