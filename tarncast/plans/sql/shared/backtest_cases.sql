-- uses: training_table
SELECT site_id AS fit, y, cumul_wind AS x1, longwave AS x2, high_rad AS x3 FROM training_table WHERE NOT held_out
