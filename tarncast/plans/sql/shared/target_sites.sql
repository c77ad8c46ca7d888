-- uses: readings
SELECT DISTINCT site_id FROM readings WHERE variable = 'Bloom_binary_mean'
