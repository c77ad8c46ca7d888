-- uses: target_sites, issue_dates
SELECT run_date, site_id, run_date + 1 AS issue_date,
       count(*) AS n_rows, count(*) FILTER (isfinite(prediction) IS NOT TRUE) AS n_missing,
       count(DISTINCT parameter) AS n_members, count(DISTINCT variable) AS n_variables,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM driver_forecast SEMI JOIN target_sites USING (site_id)
WHERE run_date + 1 IN (FROM issue_dates) OR run_date + 1 = '2026-02-01'
GROUP BY run_date, site_id
