WITH versions AS (
    SELECT datetime, site_id, CASE WHEN isfinite(depth_m) THEN depth_m END AS depth_m, variable,
           CASE WHEN isfinite(observation) THEN observation END AS observation, update_id, withdrawn
    FROM (FROM observations UNION ALL BY NAME FROM observation_updates)
)
SELECT datetime, site_id, depth_m, variable,
       CASE WHEN count(DISTINCT observation) = 1 THEN min(observation) END AS observation, update_id
FROM versions
GROUP BY datetime, site_id, depth_m, variable, update_id, withdrawn
QUALIFY row_number() OVER (PARTITION BY datetime, site_id, depth_m, variable ORDER BY update_id DESC NULLS LAST) = 1
    AND withdrawn IS NOT TRUE
