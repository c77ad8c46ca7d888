-- The observations, with null as the only missing value.
SELECT datetime, site_id, variable,
       CASE WHEN isfinite(depth_m) THEN depth_m END AS depth_m,
       CASE WHEN isfinite(observation) THEN observation END AS observation
FROM observations
