-- uses: ensemble_summaries, bloom_targets
SELECT model_id, e.site_id, reference_datetime, e.datetime, depth_m,
       (e.datetime - reference_datetime)::INT AS horizon, mean_pred AS mean, sd_pred AS sd, y
FROM ensemble_summaries AS e
LEFT JOIN bloom_targets AS t ON t.site_id = e.site_id AND t.datetime = e.datetime AND t.datetime >= '2025-01-01'
