-- uses: bloom_members
SELECT model_id, site_id, reference_datetime, datetime,
       count(*) AS n_members, count(*) - count(prediction) AS n_missing, avg(prediction) AS prob,
       quantile_cont(prediction, 0.025) AS q025, quantile_cont(prediction, 0.5) AS q50, quantile_cont(prediction, 0.975) AS q975,
       CASE WHEN n_missing = 0 THEN avg(prediction) END AS mean_pred,
       CASE WHEN n_missing = 0 THEN stddev_samp(prediction) END AS sd_pred
FROM bloom_members
GROUP BY model_id, site_id, reference_datetime, datetime
