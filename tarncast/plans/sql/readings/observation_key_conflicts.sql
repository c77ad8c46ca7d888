-- uses: readings
SELECT site_id, datetime, depth_m, variable, count(*) AS n_rows, count(DISTINCT observation) AS n_values,
       min(observation) AS min_value, max(observation) AS max_value, n_values > 1 AS conflict
FROM readings
GROUP BY site_id, datetime, depth_m, variable
HAVING n_rows > 1
