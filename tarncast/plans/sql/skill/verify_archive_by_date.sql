-- uses: archive_scores
SELECT source, model_id, site_id, site_name, valid_day AS datetime, count(*) AS n,
       CASE WHEN count(crps) = count(*) THEN avg(crps) END AS mean_crps
FROM archive_scores
GROUP BY ALL
