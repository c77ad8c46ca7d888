-- uses: bloom_targets, past_weather
SELECT site_id, count(*) AS n_targets,
       count(*) FILTER (fate = 'no_label') AS no_label,
       count(*) FILTER (fate = 'no_depth') AS no_depth,
       count(*) FILTER (fate = 'not_midnight') AS not_midnight,
       count(*) FILTER (fate = 'no_weather') AS no_weather,
       count(*) FILTER (fate = 'no_feature') AS no_feature,
       count(*) FILTER (fate = 'no_temperature') AS no_temperature,
       count(*) FILTER (fate = 'kept') AS kept
FROM (
    SELECT t.site_id,
           CASE WHEN y IS NULL THEN 'no_label'
                WHEN depth_m IS NULL THEN 'no_depth'
                WHEN t.datetime <> t.datetime::DATE THEN 'not_midnight'
                WHEN w.site_id IS NULL THEN 'no_weather'
                WHEN (northward_wind + eastward_wind + shortwave + longwave) IS NULL THEN 'no_feature'
                WHEN air_temperature IS NULL THEN 'no_temperature'
                ELSE 'kept'
           END AS fate
    FROM bloom_targets AS t LEFT JOIN past_weather AS w ON w.site_id = t.site_id AND w.datetime = t.datetime::DATE
)
GROUP BY site_id
