-- uses: daily_cases, logistic_fits(cases = daily_cases)
SELECT fit AS site_id, count(*) AS n, avg(shift) AS mean_shift, max(abs(shift)) AS max_abs_shift,
       avg(sqrt(list_dot_product([list_dot_product(line, x) FOR line IN v], x))) AS logit_sd_joint,
       avg(sqrt(list_sum([v[i][i] * x[i] * x[i] FOR i IN [1, 2, 3, 4]]))) AS logit_sd_independent
FROM (
    SELECT fit, v, [1, x1, x2, x3]::DOUBLE[] AS x,
           1 / (1 + exp(-list_dot_product([round_even(c, 2) FOR c IN b], x))) - 1 / (1 + exp(-list_dot_product(b, x))) AS shift
    FROM daily_cases JOIN logistic_fits USING (fit)
    WHERE status = 'ok'
)
GROUP BY fit
