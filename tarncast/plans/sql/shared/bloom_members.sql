SELECT model_id, site_id, reference_datetime, datetime, parameter,
       CASE WHEN isfinite(prediction) THEN prediction END AS prediction
FROM member_forecasts
WHERE variable = 'Bloom_binary_mean'
