-- uses: ensemble_summaries, bloom_targets
SELECT model_id, (e.datetime - reference_datetime)::INT AS horizon, count(*) AS n,
       sqrt(avg((mean_pred - y) ** 2)) AS rmse, sqrt(avg(sd_pred ** 2)) AS spread, spread / nullif(rmse, 0) AS spread_ratio
FROM ensemble_summaries AS e JOIN bloom_targets AS t ON t.site_id = e.site_id AND t.datetime = e.datetime
WHERE y IS NOT NULL AND n_members >= 2 AND n_missing = 0
GROUP BY 1, 2
