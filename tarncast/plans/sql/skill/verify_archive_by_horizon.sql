-- uses: archive_scores
SELECT source, model_id, site_id, site_name, horizon, count(*) AS n, avg(crps) AS mean_crps
FROM archive_scores
WHERE crps IS NOT NULL AND depth_m IS NOT NULL
GROUP BY ALL
