-- uses: bloom_targets, issue_dates
WITH last_seen AS (
    SELECT site_id, reference_datetime, datetime AS observed_at, y::DOUBLE AS mean
    FROM bloom_targets JOIN issue_dates ON datetime < reference_datetime
    WHERE y IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, reference_datetime ORDER BY datetime DESC, depth_m NULLS LAST) = 1
)
SELECT site_id, reference_datetime, horizon, reference_datetime + horizon AS datetime, observed_at, mean, 0.1 * sqrt(horizon) AS sd
FROM (SELECT *, unnest(range(31))::INT AS horizon FROM last_seen)
