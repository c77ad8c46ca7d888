-- The features of every site, run, day and member of forecast weather.
SELECT *, abs(northward_wind) + abs(eastward_wind) AS cumul_wind, (shortwave >= 150)::INT AS high_rad
FROM (
    SELECT site_id, run_date, day AS datetime, parameter AS driver_member,
           avg(value) FILTER (variable = 'air_temperature') - 273.15 AS air_temperature,
           avg(value) FILTER (variable = 'northward_wind') AS northward_wind,
           avg(value) FILTER (variable = 'eastward_wind') AS eastward_wind,
           avg(value) FILTER (variable = 'surface_downwelling_shortwave_flux_in_air') AS shortwave,
           avg(value) FILTER (variable = 'surface_downwelling_longwave_flux_in_air') AS longwave
    FROM (SELECT *, datetime::DATE AS day, CASE WHEN isfinite(prediction) THEN prediction END AS value FROM driver_forecast)
    GROUP BY site_id, run_date, day, parameter
)
