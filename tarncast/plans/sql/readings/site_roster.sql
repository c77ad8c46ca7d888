-- uses: target_sites
SELECT site_id, site_name, CASE WHEN isfinite(depth_m) THEN depth_m END AS depth_m,
       site_id IN (SELECT site_id FROM sites) AS listed,
       site_id IN (SELECT site_id FROM target_sites) AS has_target,
       site_id IN (SELECT site_id FROM driver_history) AS has_history,
       (SELECT count(DISTINCT run_date) FROM driver_forecast AS f WHERE f.site_id = known.site_id) AS n_runs,
       (SELECT count(DISTINCT parameter) FROM driver_forecast AS f WHERE f.site_id = known.site_id) AS n_driver_members
FROM (
    SELECT site_id FROM observations UNION SELECT site_id FROM driver_history
    UNION SELECT site_id FROM driver_forecast UNION SELECT site_id FROM sites
) AS known
LEFT JOIN sites USING (site_id)
