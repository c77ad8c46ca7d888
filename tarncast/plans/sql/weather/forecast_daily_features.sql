-- uses: forecast_weather, target_sites
SELECT * FROM forecast_weather SEMI JOIN target_sites USING (site_id)
