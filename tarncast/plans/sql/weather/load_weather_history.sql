-- uses: target_sites
SELECT site_id, variable, count(*) AS n_rows, count(*) FILTER (isfinite(prediction) IS NOT TRUE) AS n_missing,
       count(DISTINCT datetime::DATE) AS n_days, min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM driver_history SEMI JOIN target_sites USING (site_id)
WHERE datetime >= '2022-07-06'
GROUP BY site_id, variable
