-- uses: weather_member_probabilities
SELECT site_id, run_date + 1 AS reference_datetime, datetime, count(probability) AS n_driver_members, avg(probability) AS prediction
FROM weather_member_probabilities
WHERE datetime - (run_date + 1) BETWEEN 1 AND 30
GROUP BY ALL
