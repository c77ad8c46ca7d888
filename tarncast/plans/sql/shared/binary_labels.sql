-- uses: readings
-- Per key, its only distinct value if that is 0 or 1.
SELECT variable, site_id, datetime, depth_m,
       CASE WHEN count(DISTINCT observation) = 1 AND min(observation) IN (0, 1) THEN min(observation)::INT END AS y,
       count(*) AS n_rows
FROM readings
GROUP BY variable, site_id, datetime, depth_m
