-- uses: published_scores
WITH means AS (
    SELECT model_id, site_id, horizon, avg(crps ORDER BY crps) AS crps FROM published_scores WHERE horizon BETWEEN 1 AND 30 GROUP BY ALL
)
SELECT site_id, m.model_id, count(*) AS n_horizons, count(*) FILTER (m.crps < c.crps) AS n_better,
       min(horizon) FILTER (m.crps >= c.crps) AS first_unskilful
FROM means AS m JOIN means AS c USING (site_id, horizon)
WHERE m.model_id <> 'climatology' AND c.model_id = 'climatology'
GROUP BY site_id, m.model_id
