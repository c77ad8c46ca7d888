-- One logistic regression of y on x1, x2 and x3 for each value of `fit` in `cases`, by 25 Newton steps from 0.
-- A predictor that is null throughout is left out. The information matrix h is inverted, into v, in 2 x 2 blocks.
WITH RECURSIVE
points AS (
    SELECT fit, y, coalesce(x1, 0) AS x1, coalesce(x2, 0) AS x2, coalesce(x3, 0) AS x3,
           (x1 IS NULL)::INT AS out1, (x2 IS NULL)::INT AS out2, (x3 IS NULL)::INT AS out3
    FROM cases
),
newton(fit, step, b, v, moved, volume) AS (
    SELECT DISTINCT fit, 0, [0, 0, 0, 0]::DOUBLE[], NULL::DOUBLE[][], NULL::DOUBLE, NULL::DOUBLE FROM points
    UNION ALL (
        WITH scored AS (
            SELECT *, 1 / (1 + exp(-eta)) / (1 + exp(eta)) AS w, (2 * y - 1) / (1 + exp((2 * y - 1) * eta)) AS r
            FROM (SELECT *, b[1] + b[2] * x1 + b[3] * x2 + b[4] * x3 AS eta FROM newton JOIN points USING (fit) WHERE step < 25)
        ),
        sums AS (
            SELECT fit, step, any_value(b) AS b, [sum(r), sum(r * x1), sum(r * x2), sum(r * x3)] AS gradient,
                   sum(w) AS h00, sum(w * x1) AS h01, sum(w * x2) AS h02, sum(w * x3) AS h03,
                   sum(w * x1 * x1 + out1) AS h11, sum(w * x1 * x2) AS h12, sum(w * x1 * x3) AS h13,
                   sum(w * x2 * x2 + out2) AS h22, sum(w * x2 * x3) AS h23, sum(w * x3 * x3 + out3) AS h33
            FROM scored GROUP BY fit, step
        ),
        eliminated AS (
            SELECT *, h00 * h11 - h01 * h01 AS d,
                   (h11 * h02 - h01 * h12) / d AS m02, (h11 * h03 - h01 * h13) / d AS m03,
                   (h00 * h12 - h01 * h02) / d AS m12, (h00 * h13 - h01 * h03) / d AS m13
            FROM sums
        ),
        lower_block AS (
            SELECT *, h22 - h02 * m02 - h12 * m12 AS s22, h23 - h02 * m03 - h12 * m13 AS s23, h33 - h03 * m03 - h13 * m13 AS s33,
                   s22 * s33 - s23 * s23 AS e, s33 / e AS v22, -s23 / e AS v23, s22 / e AS v33
            FROM eliminated
        ),
        inverted AS (
            SELECT *, -m02 * v22 - m03 * v23 AS v02, -m02 * v23 - m03 * v33 AS v03,
                   -m12 * v22 - m13 * v23 AS v12, -m12 * v23 - m13 * v33 AS v13,
                   h11 / d - v02 * m02 - v03 * m03 AS v00, -h01 / d - v02 * m12 - v03 * m13 AS v01,
                   h00 / d - v12 * m12 - v13 * m13 AS v11,
                   [[v00, v01, v02, v03], [v01, v11, v12, v13], [v02, v12, v22, v23], [v03, v13, v23, v33]] AS v
            FROM lower_block
        )
        SELECT fit, step + 1, list_transform(b, lambda old, i: old + change[i]), v,
               sqrt(list_dot_product(change, change)), d * e / (h00 * h11 * h22 * h33)
        FROM (SELECT *, list_transform(v, lambda line: list_dot_product(line, gradient)) AS change FROM inverted)
    )
),
verdicts AS (
    SELECT fit, n,
           CASE WHEN n < 5 THEN 'too_few_rows'
                WHEN n_events IN (0, n) THEN 'single_class'
                WHEN (opening.volume BETWEEN 1e-13 AND 2) IS NOT TRUE THEN 'singular'
                WHEN (closing.moved < 1e-6 AND closing.volume > 1e-15) IS NOT TRUE THEN 'separated'
                ELSE 'ok'
           END AS status,
           CASE WHEN status = 'ok' THEN closing.b END AS b,
           CASE WHEN status = 'ok' THEN closing.v END AS v
    FROM (SELECT fit, count(*) AS n, sum(y) AS n_events FROM points GROUP BY fit)
    JOIN (FROM newton WHERE step = 1) AS opening USING (fit)
    JOIN (FROM newton WHERE step = 25) AS closing USING (fit)
)
SELECT fit, n, status, b, v,
       stddev_samp(y - 1 / (1 + exp(-eta))) AS sigma, 2 * sum(ln(1 + exp((1 - 2 * y) * eta))) AS deviance
FROM (SELECT *, b[1] + b[2] * x1 + b[3] * x2 + b[4] * x3 AS eta FROM verdicts JOIN points USING (fit))
GROUP BY fit, n, status, b, v
