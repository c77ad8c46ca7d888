-- uses: probability_pairs, logistic_fits(cases = early_probability_cases)
SELECT model_id, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
       any_value(b[1]) AS intercept, any_value(b[2]) AS slope,
       avg((p - y) ** 2) FILTER (is_test) AS brier_before,
       avg((1 / (1 + exp(-b[1] - b[2] * p)) - y) ** 2) FILTER (is_test) AS brier_after
FROM (SELECT model_id, p, y, datetime >= '2025-07-01' AS is_test FROM probability_pairs)
LEFT JOIN logistic_fits ON fit = model_id
GROUP BY model_id
