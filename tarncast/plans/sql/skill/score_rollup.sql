-- uses: published_scores
SELECT model_id, grain,
       CASE WHEN grain IN ('site_month', 'site') THEN site_id END AS site_id,
       CASE WHEN grain IN ('site_month', 'month') THEN date_trunc('month', datetime)::DATE END AS valid_month,
       count(*) AS n, avg(crps) AS mean_crps
FROM (SELECT *, unnest(['site_month', 'site', 'month', 'overall']) AS grain FROM published_scores)
GROUP BY 1, 2, 3, 4
