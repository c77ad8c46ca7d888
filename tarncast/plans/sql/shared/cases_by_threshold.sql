-- uses: training_table
SELECT {'site_id': site_id, 'threshold': threshold} AS fit, y,
       cumul_wind AS x1, longwave AS x2, (shortwave >= threshold)::INT AS x3
FROM (SELECT *, unnest([100, 125, 150, 175, 200]) AS threshold FROM training_table WHERE NOT held_out)
