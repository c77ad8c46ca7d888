-- uses: daily_cases
-- 25 Newton steps from 0. Centring the predictors on each site's weighted means takes the intercepts out of the
-- system, and Cramer's rule solves what remains for the three slopes.
WITH RECURSIVE
points AS (
    SELECT fit AS site_id, y, x1, x2, x3 FROM daily_cases
    QUALIFY min(y) OVER (PARTITION BY fit) < max(y) OVER (PARTITION BY fit)
),
newton(site_id, step, a, b1, b2, b3, moved, volume) AS (
    SELECT DISTINCT site_id, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM points
    UNION ALL (
        WITH scored AS (
            SELECT *, 1 / (1 + exp(-eta)) / (1 + exp(eta)) AS w, (2 * y - 1) / (1 + exp((2 * y - 1) * eta)) AS r
            FROM (SELECT *, a + b1 * x1 + b2 * x2 + b3 * x3 AS eta FROM newton JOIN points USING (site_id) WHERE step < 25)
        ),
        centres AS (
            SELECT site_id, step, a, b1, b2, b3, sum(r) / sum(w) AS lift,
                   sum(w * x1) / sum(w) AS m1, sum(w * x2) / sum(w) AS m2, sum(w * x3) / sum(w) AS m3
            FROM scored GROUP BY ALL
        ),
        sums AS (
            SELECT sum(r * z1) AS g1, sum(r * z2) AS g2, sum(r * z3) AS g3,
                   sum(w * z1 * z1) AS h11, sum(w * z1 * z2) AS h12, sum(w * z1 * z3) AS h13,
                   sum(w * z2 * z2) AS h22, sum(w * z2 * z3) AS h23, sum(w * z3 * z3) AS h33,
                   sum(w * x1 * x1) * sum(w * x2 * x2) * sum(w * x3 * x3) AS uncentred
            FROM (SELECT r, w, x1, x2, x3, x1 - m1 AS z1, x2 - m2 AS z2, x3 - m3 AS z3 FROM scored JOIN centres USING (site_id))
        ),
        cofactors AS (
            SELECT *, h22 * h33 - h23 * h23 AS c11, h13 * h23 - h12 * h33 AS c12, h12 * h23 - h13 * h22 AS c13,
                   h11 * h33 - h13 * h13 AS c22, h12 * h13 - h11 * h23 AS c23, h11 * h22 - h12 * h12 AS c33,
                   h11 * c11 + h12 * c12 + h13 * c13 AS determinant
            FROM sums
        ),
        change AS (
            SELECT (c11 * g1 + c12 * g2 + c13 * g3) / determinant AS d1, (c12 * g1 + c22 * g2 + c23 * g3) / determinant AS d2,
                   (c13 * g1 + c23 * g2 + c33 * g3) / determinant AS d3, determinant / uncentred AS volume
            FROM cofactors
        )
        SELECT site_id, step + 1, a + lift - m1 * d1 - m2 * d2 - m3 * d3, b1 + d1, b2 + d2, b3 + d3,
               abs(lift) + abs(d1) + abs(d2) + abs(d3), volume
        FROM centres, change
    )
),
fits AS (
    FROM newton WHERE step = 25 QUALIFY bool_and((moved < 1e-6 AND volume BETWEEN 1e-15 AND 2) IS TRUE) OVER ()
)
SELECT site_id, n, a AS b_intercept, b1 AS b_cumul_wind, b2 AS b_longwave, b3 AS b_high_rad
FROM (SELECT site_id, count(*) AS n FROM points GROUP BY site_id) LEFT JOIN fits USING (site_id)
