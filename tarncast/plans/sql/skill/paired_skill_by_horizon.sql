-- uses: archive_scores
WITH cases AS (
    SELECT source, model_id, site_id, issue_day, horizon, avg(crps) AS crps FROM archive_scores WHERE crps IS NOT NULL GROUP BY ALL
)
SELECT m.model_id, b.model_id AS baseline_id, horizon, count(*) AS n,
       avg(m.crps) AS model_crps, avg(b.crps) AS baseline_crps, model_crps / nullif(baseline_crps, 0) AS crps_ratio
FROM cases AS m JOIN cases AS b USING (site_id, issue_day, horizon)
WHERE m.source = 'members' AND b.source = 'baseline'
GROUP BY m.model_id, b.model_id, horizon
