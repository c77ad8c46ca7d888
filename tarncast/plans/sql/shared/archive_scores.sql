-- uses: score_member_forecasts, score_baselines
SELECT scores.*, site_name
FROM (
    SELECT 'members' AS source, model_id, site_id, reference_datetime AS issue_day, datetime AS valid_day, horizon, depth_m, crps
    FROM score_member_forecasts
    UNION ALL
    SELECT 'baseline', model_id, site_id, reference_datetime::DATE, datetime::DATE, horizon, depth_m, crps
    FROM score_baselines
) AS scores
LEFT JOIN sites USING (site_id)
