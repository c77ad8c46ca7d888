-- uses: binary_labels, past_weather
SELECT variable, l.site_id, w.datetime, depth_m, y, air_temperature, shortwave, longwave, cumul_wind, high_rad
FROM binary_labels AS l JOIN past_weather AS w ON l.site_id = w.site_id AND l.datetime = w.datetime
WHERE (y + depth_m + air_temperature + shortwave + longwave + cumul_wind) IS NOT NULL
