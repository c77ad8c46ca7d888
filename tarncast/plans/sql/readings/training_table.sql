-- uses: complete_cases
SELECT * EXCLUDE (variable), datetime >= '2025-01-01' AS held_out FROM complete_cases WHERE variable = 'Bloom_binary_mean'
