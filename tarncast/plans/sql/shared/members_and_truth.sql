-- Each weather member's daily mean beside the daily mean that came.
SELECT *, (day - run_date)::INT AS lead_days, floor((day - run_date) / 7)::INT AS lead_week
FROM (
    SELECT site_id, run_date, datetime::DATE AS day, variable, parameter, avg(prediction) AS member
    FROM driver_forecast WHERE isfinite(prediction) GROUP BY ALL
)
JOIN (
    SELECT site_id, datetime::DATE AS day, variable, avg(prediction) AS truth
    FROM driver_history WHERE isfinite(prediction) GROUP BY ALL
) USING (site_id, day, variable)
WHERE variable IN ('air_temperature', 'northward_wind', 'eastward_wind',
                   'surface_downwelling_shortwave_flux_in_air', 'surface_downwelling_longwave_flux_in_air')
