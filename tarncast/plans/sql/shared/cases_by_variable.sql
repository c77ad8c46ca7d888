-- uses: complete_cases
SELECT {'variable': variable, 'site_id': site_id} AS fit, y, cumul_wind AS x1, longwave AS x2, high_rad AS x3
FROM complete_cases
WHERE variable IN ('Bloom_binary_mean', 'Low_oxygen_binary') AND datetime >= '2022-07-06'
