-- uses: published_scores(bloom_targets = streamed_labels)
SELECT model_id, site_id, datetime::DATE AS datetime, count(*) AS n, avg(crps) AS mean_crps
FROM published_scores
GROUP BY 1, 2, 3
