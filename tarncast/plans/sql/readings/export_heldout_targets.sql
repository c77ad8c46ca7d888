-- uses: bloom_targets
SELECT datetime, site_id, depth_m, y::DOUBLE AS bloom_binary_mean FROM bloom_targets WHERE datetime >= '2025-01-01'
