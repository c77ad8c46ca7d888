-- uses: daily_states
-- Every issue day looks back over the whole record of its model at its site.
WITH forecasts AS (
    SELECT model_id, site_id, reference_datetime::DATE AS issued, datetime::DATE AS day,
           least(greatest(avg(mean), 0), 1) AS p
    FROM baseline_summaries
    WHERE project_id = 'reservoir_challenge' AND duration = 'P1D' AND variable = 'Bloom_binary_mean'
      AND isfinite(mean) AND day - issued BETWEEN 1 AND 30
    GROUP BY ALL
),
scores AS (
    SELECT model_id, site_id, day, (p - state) ** 2 AS error FROM forecasts JOIN daily_states USING (site_id, day)
),
records AS (
    SELECT issue.*, count(error) AS k, (count(error) + 1) / (coalesce(sum(error), 0) + 0.25) AS weight
    FROM (SELECT DISTINCT model_id, site_id, issued FROM forecasts) AS issue
    LEFT JOIN scores ON scores.model_id = issue.model_id AND scores.site_id = issue.site_id AND day < issued
    GROUP BY ALL
)
SELECT site_id, issued AS reference_datetime, day AS datetime, count(*) AS n_models, sum(k)::BIGINT AS n_scored,
       sum(weight * p) / sum(weight) AS prediction
FROM forecasts JOIN records USING (model_id, site_id, issued)
GROUP BY ALL
