-- uses: target_sites, daily_cases, logistic_fits(cases = pooled_cases)
-- 40 Newton steps from the pooled fit, none longer than 1. The penalty adds 1 to the diagonal of the information
-- matrix h, so Gaussian elimination needs no pivoting. The line of each term holds its row of h, then its gradient.
WITH RECURSIVE
pooled AS (SELECT [b[1] + 300 * b[3], b[2], 100 * b[3], b[4]] AS centre FROM logistic_fits WHERE status = 'ok'),
points AS (SELECT fit AS site_id, y, [1, x1, (x2 - 300) / 100, x3]::DOUBLE[] AS x FROM daily_cases),
newton(site_id, step, b) AS (
    SELECT DISTINCT site_id, 0, centre FROM points, pooled
    UNION ALL (
        WITH scored AS (
            SELECT *, 1 / (1 + exp(-list_dot_product(b, x))) AS p, p * (1 - p) AS w
            FROM newton JOIN points USING (site_id) WHERE step < 40
        ),
        lines AS (
            SELECT site_id, step, i, any_value(b) AS b,
                   [sum(w * x[i] * x[1]) + (i = 1)::INT, sum(w * x[i] * x[2]) + (i = 2)::INT,
                    sum(w * x[i] * x[3]) + (i = 3)::INT, sum(w * x[i] * x[4]) + (i = 4)::INT,
                    sum((y - p) * x[i]) - any_value(scored.b[i] - centre[i])] AS line
            FROM scored, pooled, range(1, 5) AS terms(i) GROUP BY site_id, step, i
        ),
        systems AS (SELECT site_id, step, any_value(b) AS b, list(line ORDER BY i) AS h FROM lines GROUP BY site_id, step),
        without_1 AS (SELECT *, list_transform(h[2:], lambda l: list_transform(l, lambda v, j: v - l[1] * h[1][j] / h[1][1])) AS s FROM systems),
        without_2 AS (SELECT *, list_transform(s[2:], lambda l: list_transform(l, lambda v, j: v - l[2] * s[1][j] / s[1][2])) AS t FROM without_1),
        solved AS (
            SELECT *, (t[2][5] * t[1][3] - t[2][3] * t[1][5]) / (t[2][4] * t[1][3] - t[2][3] * t[1][4]) AS d4,
                   (t[1][5] - t[1][4] * d4) / t[1][3] AS d3,
                   (s[1][5] - s[1][4] * d4 - s[1][3] * d3) / s[1][2] AS d2,
                   (h[1][5] - h[1][4] * d4 - h[1][3] * d3 - h[1][2] * d2) / h[1][1] AS d1,
                   [d1, d2, d3, d4] AS change
            FROM without_2
        )
        SELECT site_id, step + 1, list_transform(b, lambda old, j: old + change[j] / greatest(1, sqrt(list_dot_product(change, change))))
        FROM solved
    )
),
fits AS (
    SELECT site_id, coalesce(b, centre) AS b
    FROM target_sites LEFT JOIN (FROM newton WHERE step = 40) USING (site_id) LEFT JOIN pooled ON true
)
SELECT site_id, coalesce(n, 0) AS n, b[1] AS b_intercept, b[2] AS b_cumul_wind, b[3] AS b_longwave_scaled, b[4] AS b_high_rad
FROM fits LEFT JOIN (SELECT site_id, count(*) AS n FROM points GROUP BY site_id) USING (site_id)
