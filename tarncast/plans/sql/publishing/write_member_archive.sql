SELECT reference_datetime, model_id, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites,
       count(*) FILTER (isfinite(prediction) IS NOT TRUE) AS n_missing,
       sum(prediction) FILTER (isfinite(prediction)) AS sum_prediction
FROM member_forecasts
GROUP BY reference_datetime, model_id
