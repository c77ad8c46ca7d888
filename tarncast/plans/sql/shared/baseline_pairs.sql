-- uses: read_baseline_archive, bloom_targets
SELECT model_id, site_id, reference_datetime, datetime, depth_m,
       (datetime::DATE - reference_datetime::DATE)::INT AS horizon, mean, sd, y
FROM read_baseline_archive LEFT JOIN bloom_targets USING (site_id, datetime)
