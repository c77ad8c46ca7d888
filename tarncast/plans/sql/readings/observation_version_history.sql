WITH entries AS (
    SELECT datetime, site_id, CASE WHEN isfinite(depth_m) THEN depth_m END AS depth_m, variable, update_id,
           CASE WHEN isfinite(observation) AND withdrawn IS NOT TRUE THEN observation END AS observation,
           withdrawn IS TRUE AS withdrawn, received_at AS valid_from
    FROM (FROM observations UNION ALL BY NAME FROM observation_updates)
)
SELECT datetime, site_id, depth_m, variable, update_id,
       CASE WHEN count(DISTINCT observation) = 1 THEN min(observation) END AS observation, withdrawn, valid_from,
       min(valid_from) OVER greater_ids AS valid_to
FROM entries
GROUP BY datetime, site_id, depth_m, variable, update_id, withdrawn, valid_from
WINDOW greater_ids AS (
    PARTITION BY datetime, site_id, depth_m, variable ORDER BY update_id NULLS FIRST
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
QUALIFY (valid_from < valid_to) IS NOT FALSE
