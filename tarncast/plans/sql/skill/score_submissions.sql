-- uses: upsert_submitted_forecasts, bloom_targets
SELECT model_id, (f.datetime - reference_datetime)::INT AS horizon, count(*) AS n,
       avg((prediction - y) ** 2) AS brier, avg(prediction) AS mean_prediction, avg(y) AS event_rate
FROM upsert_submitted_forecasts AS f JOIN bloom_targets AS t ON t.site_id = f.site_id AND t.datetime = f.datetime
WHERE project_id = 'reservoir_challenge' AND variable = 'Bloom_binary_mean' AND prediction IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
