SELECT site_id, datetime::DATE AS datetime, variable, count(*) FILTER (isfinite(prediction)) AS n_values,
       avg(prediction) FILTER (isfinite(prediction)) - if(variable = 'air_temperature', 273.15, 0) AS prediction
FROM driver_history
GROUP BY 1, 2, 3
