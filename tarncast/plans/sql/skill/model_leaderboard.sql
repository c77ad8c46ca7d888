-- uses: published_scores
WITH common_cases AS (
    SELECT site_id, model_id, avg(crps) AS crps
    FROM published_scores
    GROUP BY site_id, model_id, reference_datetime::DATE, horizon
    QUALIFY count(*) OVER (PARTITION BY site_id, reference_datetime::DATE, horizon) = count(DISTINCT model_id) OVER (PARTITION BY site_id)
),
means AS (SELECT site_id, model_id, count(*) AS n, avg(crps) AS mean_crps FROM common_cases GROUP BY ALL)
SELECT *, (SELECT 1 + count(*) FROM means AS rival WHERE rival.site_id = own.site_id AND own.mean_crps - rival.mean_crps > 0.000001)::INT AS place
FROM means AS own
