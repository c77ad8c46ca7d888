-- uses: training_table
SELECT {'site_id': site_id, 'test_year': test_year} AS fit, y, cumul_wind AS x1, longwave AS x2, high_rad AS x3
FROM training_table JOIN (SELECT DISTINCT site_id, year(datetime)::INT AS test_year FROM training_table) USING (site_id)
WHERE year(datetime) <> test_year
