-- uses: weather_cases
WITH lines AS (
    SELECT site_id, variable, lead_week, regr_intercept(truth, forecast) AS intercept, regr_slope(truth, forecast) AS slope
    FROM weather_cases
    GROUP BY site_id, variable, lead_week
    HAVING count(*) >= 5 AND max(forecast) - min(forecast) >= 0.000001
)
SELECT site_id, variable, lead_week, count(*) AS n, intercept, slope,
       sqrt(avg((forecast - truth) ** 2)) AS rmse_before, sqrt(avg((intercept + slope * forecast - truth) ** 2)) AS rmse_after
FROM weather_cases LEFT JOIN lines USING (site_id, variable, lead_week)
GROUP BY ALL
