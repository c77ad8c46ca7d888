-- uses: daily_states, past_weather
-- Per site with a unique maximum, the logistic regression of a day's state on its weather and the day before's state,
-- by 25 Newton steps from 0. The line of each term holds its row of the information matrix and then its gradient, and
-- Gauss-Jordan elimination leaves the step in the last column.
WITH RECURSIVE
points AS (
    SELECT s.site_id, state AS y, [1, cumul_wind, longwave, high_rad, previous_state]::DOUBLE[] AS x
    FROM daily_states AS s JOIN past_weather AS w ON s.site_id = w.site_id AND day = datetime
    WHERE day < '2025-01-01' AND previous_day = day - 1 AND (cumul_wind + longwave + high_rad) IS NOT NULL
),
newton(site_id, n_train, step, b, moved, volume) AS (
    SELECT site_id, count(*), 0, [0, 0, 0, 0, 0]::DOUBLE[], NULL::DOUBLE, NULL::DOUBLE FROM points GROUP BY site_id
    UNION ALL (
        WITH scored AS (
            SELECT *, 1 / (1 + exp(-eta)) / (1 + exp(eta)) AS w, (2 * y - 1) / (1 + exp((2 * y - 1) * eta)) AS r
            FROM (SELECT *, list_dot_product(b, x) AS eta FROM newton JOIN points USING (site_id) WHERE step < 25)
        ),
        lines AS (
            SELECT site_id, n_train, step, i, any_value(b) AS b,
                   [sum(w * x[i] * x[1]), sum(w * x[i] * x[2]), sum(w * x[i] * x[3]), sum(w * x[i] * x[4]),
                    sum(w * x[i] * x[5]), sum(r * x[i])] AS line
            FROM scored, range(1, 6) AS terms(i) GROUP BY site_id, n_train, step, i
        ),
        solved AS (
            SELECT *, list_reduce([h, h, h, h, h, h], lambda m, unused, next: list_transform(m, lambda l, i: list_transform(l,
                          lambda v, j: if(i = next - 1, v, v - l[next - 1] * m[next - 1][j] / m[next - 1][next - 1])))) AS diagonal
            FROM (SELECT site_id, n_train, step, any_value(b) AS b, list(line ORDER BY i) AS h FROM lines GROUP BY ALL)
        )
        SELECT site_id, n_train, step + 1, list_transform(b, lambda old, i: old + change[i]), sqrt(list_dot_product(change, change)),
               list_product(list_transform(diagonal, lambda l, i: l[i] / h[i][i]))
        FROM (SELECT *, list_transform(diagonal, lambda l, i: l[6] / l[i]) AS change FROM solved)
    )
)
SELECT site_id, n_train, b FROM newton WHERE step = 25 AND moved < 1e-6 AND volume BETWEEN 1e-13 AND 2
