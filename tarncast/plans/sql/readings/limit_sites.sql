-- uses: readings, target_sites
SELECT site_id, datetime, depth_m, observation
FROM readings
WHERE variable = 'Bloom_binary_mean' AND site_id IN (SELECT site_id FROM target_sites ORDER BY site_id LIMIT 2)
