-- uses: binary_labels
SELECT site_id, datetime, depth_m, y, n_rows FROM binary_labels WHERE variable = 'Bloom_binary_mean'
