-- uses: published, bloom_targets
WITH means AS (
    SELECT model_id, site_id, datetime, horizon, least(greatest(avg(mean), 0), 1) AS p FROM published WHERE mean IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT horizon, climatology.p AS c, persistence.p AS r, y
    FROM (FROM means WHERE model_id = 'climatology') AS climatology
    JOIN (FROM means WHERE model_id = 'persistenceRW') AS persistence USING (site_id, datetime, horizon)
    JOIN bloom_targets USING (site_id, datetime)
    WHERE y IS NOT NULL
),
weights AS (
    SELECT horizon, least(greatest(coalesce(sum((r - c) * (y - c)) / nullif(sum((r - c) ** 2), 0), 0), 0), 1) AS weight
    FROM pairs GROUP BY horizon
)
SELECT horizon, count(*) AS n, weight, avg((weight * r + (1 - weight) * c - y) ** 2) AS brier_blend,
       avg((r - y) ** 2) AS brier_persistence, avg((c - y) ** 2) AS brier_climatology
FROM pairs JOIN weights USING (horizon)
GROUP BY horizon, weight
