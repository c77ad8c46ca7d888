SELECT source, site_id, variable, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (value < low OR value > high) AS n_implausible,
       min(datetime) FILTER (value < low OR value > high) AS first_implausible
FROM (
    SELECT *, CASE WHEN isfinite(prediction) THEN prediction END AS value
    FROM (SELECT 'history' AS source, * FROM driver_history UNION ALL BY NAME SELECT 'forecast' AS source, * FROM driver_forecast)
)
JOIN (
    VALUES ('air_temperature', 180, 335), ('northward_wind', -75, 75), ('eastward_wind', -75, 75),
           ('surface_downwelling_shortwave_flux_in_air', 0, 1400), ('surface_downwelling_longwave_flux_in_air', 40, 700)
) AS ranges(variable, low, high) USING (variable)
GROUP BY source, site_id, variable
