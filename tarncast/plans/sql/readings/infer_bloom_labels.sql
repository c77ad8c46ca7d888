-- uses: observations_wide
-- Every level is tried against every labelled row.
WITH cells AS (
    SELECT site_id, datetime, depth_m,
           CASE WHEN bloom_binary_mean IN (0, 1) THEN bloom_binary_mean::INT END AS y,
           CASE WHEN chlorophyll_ugl >= 0 THEN chlorophyll_ugl END AS chlorophyll
    FROM observations_wide
),
labelled AS (
    SELECT y, chlorophyll, count(*) AS n FROM cells WHERE y IS NOT NULL AND chlorophyll IS NOT NULL GROUP BY ALL
),
best AS (
    SELECT level
    FROM (SELECT DISTINCT chlorophyll AS level FROM labelled)
    ORDER BY (SELECT coalesce(sum(n), 0) FROM labelled WHERE y != (chlorophyll >= level)::INT), level
    LIMIT 1
)
SELECT site_id, datetime, depth_m, chlorophyll, threshold, coalesce(y, answer) AS label,
       CASE WHEN y != answer THEN 'disputed'
            WHEN y IS NOT NULL THEN 'measured'
            WHEN answer IS NOT NULL THEN 'inferred'
            ELSE 'unknown'
       END AS status
FROM (SELECT *, (chlorophyll >= threshold)::INT AS answer FROM (SELECT *, (FROM best) AS threshold FROM cells))
WHERE y IS NOT NULL OR chlorophyll IS NOT NULL
