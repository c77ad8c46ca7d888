-- uses: probability_pairs
WITH expenses AS (
    SELECT model_id, cost_pct, threshold_pct::INT AS threshold_pct,
           sum(if(p >= threshold_pct / 100, cost_pct, 100 * y)) AS following,
           least(sum(cost_pct), sum(100 * y)) AS unaided, sum(cost_pct * y) AS perfect
    FROM probability_pairs, range(10, 100, 10) AS thresholds(threshold_pct), unnest([5, 10, 20, 35, 50]) AS costs(cost_pct)
    GROUP BY 1, 2, 3
)
SELECT model_id, cost_pct, threshold_pct, (unaided - following) / nullif(unaided - perfect, 0) AS value
FROM expenses
QUALIFY row_number() OVER (PARTITION BY model_id, cost_pct ORDER BY following, threshold_pct) = 1
