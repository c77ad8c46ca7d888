-- uses: weather_cases
SELECT variable, lead_days, count(*) AS n, avg(forecast - truth) AS bias, avg(abs(forecast - truth)) AS mae,
       sqrt(avg((forecast - truth) ** 2)) AS rmse, sqrt(avg(variance)) AS spread
FROM weather_cases
GROUP BY variable, lead_days
