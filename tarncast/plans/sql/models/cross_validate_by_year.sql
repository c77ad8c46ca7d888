-- uses: training_table, cases_by_left_out_year, logistic_fits(cases = cases_by_left_out_year)
SELECT site_id, fit.test_year AS test_year, n AS n_train, count(*) AS n_test,
       avg((y - 1 / (1 + exp(-eta))) ** 2) AS brier,
       avg(greatest((1 - 2 * y) * eta, 0) + ln(1 + exp(-abs(eta)))) AS log_loss,
       avg((y - base_rate) ** 2) AS base_brier
FROM (
    SELECT *, b[1] + b[2] * cumul_wind + b[3] * longwave + b[4] * high_rad AS eta
    FROM logistic_fits
    JOIN (SELECT fit, avg(y) AS base_rate FROM cases_by_left_out_year GROUP BY fit) USING (fit)
    JOIN training_table ON site_id = fit.site_id AND year(datetime) = fit.test_year
    WHERE status = 'ok'
)
GROUP BY ALL
