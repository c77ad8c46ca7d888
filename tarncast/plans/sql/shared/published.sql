-- All models' daily bloom forecasts.
SELECT model_id, site_id, reference_datetime, datetime,
       (datetime::DATE - reference_datetime::DATE)::INT AS horizon,
       CASE WHEN isfinite(mean) THEN mean END AS mean,
       CASE WHEN isfinite(sd) THEN sd END AS sd,
       CASE WHEN isfinite(mean) THEN least(greatest(mean, 0), 1) END AS p
FROM baseline_summaries
WHERE project_id = 'reservoir_challenge' AND duration = 'P1D' AND variable = 'Bloom_binary_mean'
