-- uses: fit_site_models(readings = merge_observation_updates)
SELECT site_id, site_id IN (SELECT site_id FROM observation_updates WHERE variable = 'Bloom_binary_mean') AS refitted,
       * EXCLUDE (site_id)
FROM fit_site_models
