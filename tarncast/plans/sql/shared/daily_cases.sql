-- uses: training_table
SELECT site_id AS fit, datetime, depth_m, y, cumul_wind AS x1, longwave AS x2, high_rad AS x3
FROM training_table
WHERE datetime >= '2022-07-06'
