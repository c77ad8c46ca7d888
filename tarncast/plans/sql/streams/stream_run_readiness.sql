-- uses: needed_cells
SELECT site_id, run_date, n_rows, count(driver_member) AS n_present, count(*) FILTER (usable) AS n_usable, n_present = 961 AS ready
FROM (SELECT site_id, run_date, count(*) AS n_rows FROM driver_forecast GROUP BY ALL)
LEFT JOIN needed_cells USING (site_id, run_date)
GROUP BY site_id, run_date, n_rows
