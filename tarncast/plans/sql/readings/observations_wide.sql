-- uses: readings
SELECT site_id, datetime, depth_m,
       max(value) FILTER (variable = 'Bloom_binary_mean') AS bloom_binary_mean,
       max(value) FILTER (variable = 'Low_oxygen_binary') AS low_oxygen_binary,
       max(value) FILTER (variable = 'chlorophyll_ugl') AS chlorophyll_ugl,
       max(value) FILTER (variable = 'water_temp_c') AS water_temp_c,
       max(value) FILTER (variable = 'secchi_m') AS secchi_m,
       (count(*) FILTER (n_values > 1))::INT AS n_conflicts
FROM (
    SELECT site_id, datetime, depth_m, variable, count(DISTINCT observation) AS n_values,
           CASE WHEN n_values = 1 THEN min(observation) END AS value
    FROM readings
    WHERE variable IN ('Bloom_binary_mean', 'Low_oxygen_binary', 'chlorophyll_ugl', 'water_temp_c', 'secchi_m')
    GROUP BY site_id, datetime, depth_m, variable
)
GROUP BY site_id, datetime, depth_m
