-- uses: transition_fits, daily_states, past_weather, forecast_weather
-- A day's step is its chance of a bloom after a clear day and after a bloom. Two steps in a row make one such step.
WITH starts AS (
    SELECT runs.site_id, run_date, day AS observed_on, state, n_train, b
    FROM (SELECT DISTINCT site_id, run_date FROM driver_forecast) AS runs
    ASOF JOIN daily_states ON runs.site_id = daily_states.site_id AND run_date >= day
    JOIN transition_fits ON runs.site_id = transition_fits.site_id
),
weather AS (
    SELECT site_id, run_date, driver_member, datetime, cumul_wind, longwave, high_rad
    FROM starts JOIN past_weather USING (site_id)
    JOIN (SELECT DISTINCT site_id, run_date, driver_member FROM forecast_weather) USING (site_id, run_date)
    WHERE datetime > observed_on AND datetime <= run_date
    UNION ALL
    SELECT site_id, run_date, driver_member, datetime, cumul_wind, longwave, high_rad
    FROM forecast_weather WHERE datetime - run_date BETWEEN 1 AND 31
),
paths AS (
    SELECT *, list([1 / (1 + exp(-eta)), 1 / (1 + exp(-eta - b[5]))]) OVER so_far AS steps
    FROM (SELECT *, b[1] + b[2] * cumul_wind + b[3] * longwave + b[4] * high_rad AS eta FROM weather JOIN starts USING (site_id, run_date))
    WHERE eta IS NOT NULL
    WINDOW so_far AS (PARTITION BY site_id, run_date, driver_member ORDER BY datetime)
)
SELECT site_id, run_date + 1 AS reference_datetime, datetime, observed_on, n_train, count(*) AS n_driver_members,
       avg(list_reduce(steps, lambda before, p: list_transform(before, lambda q: q * p[2] + (1 - q) * p[1]))[state + 1]) AS prediction
FROM paths
WHERE datetime > run_date + 1
GROUP BY ALL
