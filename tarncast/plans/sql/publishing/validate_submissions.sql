-- uses: typed_submission_rows
WITH cells AS (
    SELECT submission_id, row_id, valid_day, issue_day, depth, p,
           [datetime, reference_datetime, site_id, variable, model_id, project_id, depth_m] AS row_key,
           nullif(nullif(COLUMNS(* EXCLUDE (submission_id, row_id, valid_day, issue_day, depth, p)), ''), 'NA')
    FROM typed_submission_rows
)
SELECT submission_id, count(row_id) AS n_rows,
       count(row_id) FILTER ((datetime || reference_datetime || site_id || variable || model_id || project_id) IS NULL) AS missing_key,
       count(row_id) FILTER ((datetime IS NOT NULL AND valid_day IS NULL) OR (reference_datetime IS NOT NULL AND issue_day IS NULL)) AS bad_date,
       count(row_id) FILTER (valid_day <= issue_day) AS not_future,
       count(row_id) FILTER ((duration = 'P1D' AND family = 'bernoulli' AND parameter = 'prob') IS NOT TRUE) AS bad_label,
       count(row_id) FILTER (depth_m IS NOT NULL AND depth IS NULL) AS bad_depth,
       count(row_id) FILTER (prediction IS NOT NULL AND (p BETWEEN 0 AND 1) IS NOT TRUE) AS bad_prediction,
       count(row_id) - count(DISTINCT row_key) AS repeated_key,
       header IS NOT DISTINCT FROM
           'datetime,reference_datetime,duration,site_id,family,depth_m,parameter,variable,prediction,model_id,project_id' AS header_ok,
       header_ok AND n_rows > 0
           AND missing_key + bad_date + not_future + bad_label + bad_depth + bad_prediction + repeated_key = 0 AS accepted
FROM submissions LEFT JOIN cells USING (submission_id)
GROUP BY submission_id, header
