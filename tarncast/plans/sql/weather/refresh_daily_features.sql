-- uses: past_weather
SELECT site_id, datetime, n_rows, air_temperature, longwave, cumul_wind, high_rad FROM past_weather
