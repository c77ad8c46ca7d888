-- uses: target_sites, issue_dates
SELECT wanted.site_id, reference_datetime, run_date, (reference_datetime - run_date)::INT AS age_days, count(day) AS n_days
FROM (FROM target_sites, issue_dates) AS wanted
LEFT JOIN (SELECT DISTINCT site_id, run_date, datetime::DATE AS day FROM driver_forecast) AS held
       ON held.site_id = wanted.site_id AND run_date < reference_datetime
      AND day BETWEEN reference_datetime AND reference_datetime + 30
GROUP BY wanted.site_id, reference_datetime, run_date
QUALIFY row_number() OVER (PARTITION BY wanted.site_id, reference_datetime ORDER BY run_date DESC) = 1
