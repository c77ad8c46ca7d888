WITH updates AS (
    SELECT DISTINCT update_id, received_at, site_id, datetime, variable, withdrawn,
           CASE WHEN isfinite(depth_m) THEN depth_m END AS depth_m,
           CASE WHEN isfinite(observation) THEN observation END AS observation
    FROM observation_updates
)
SELECT site_id, datetime, depth_m, variable, update_id, observation,
       count(*) OVER reading AS n_versions, min(received_at) OVER reading AS first_received
FROM updates
WINDOW reading AS (PARTITION BY site_id, datetime, depth_m, variable)
QUALIFY update_id = max(update_id) OVER reading AND NOT withdrawn
