-- uses: past_weather, target_sites
SELECT * EXCLUDE (n_rows) FROM past_weather SEMI JOIN target_sites USING (site_id)
