-- uses: training_table
SELECT {'site_id': site_id, 'cutoff': cutoff} AS fit, y, cumul_wind AS x1, longwave AS x2, high_rad AS x3
FROM (SELECT *, make_date(2025, unnest(range(1, 13)), 1) AS cutoff FROM training_table)
WHERE datetime < cutoff
