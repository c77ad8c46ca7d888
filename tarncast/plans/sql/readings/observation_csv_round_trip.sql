-- uses: readings
SELECT datetime, nullif(nullif(site_id, ''), 'NA') AS site_id, depth_m, variable, observation
FROM readings
WHERE variable = 'Bloom_binary_mean'
