WITH archived AS (
    SELECT 'weather' AS archive, run_date AS start_day, site_id, datetime, prediction AS value FROM driver_forecast
    UNION ALL
    SELECT 'summaries', reference_datetime::DATE, site_id, datetime, mean FROM baseline_summaries
)
SELECT archive, start_day, site_id, count(*) AS n_rows, count(DISTINCT datetime::DATE) AS n_days,
       count(*) FILTER (isfinite(value) IS NOT TRUE) AS n_missing, sum(abs(value)) FILTER (isfinite(value)) AS sum_abs
FROM archived
GROUP BY ALL
