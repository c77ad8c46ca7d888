-- uses: typed_submission_rows, validate_submissions
SELECT project_id, model_id, site_id, variable, depth AS depth_m, issue_day AS reference_datetime, valid_day AS datetime,
       p AS prediction, submission_id
FROM typed_submission_rows JOIN submissions USING (submission_id) JOIN validate_submissions USING (submission_id)
WHERE accepted
QUALIFY row_number() OVER (
    PARTITION BY project_id, model_id, site_id, variable, depth, issue_day, valid_day
    ORDER BY submitted_at DESC, submission_id DESC, row_id DESC
) = 1
