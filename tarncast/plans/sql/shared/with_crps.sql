-- The rows of `pairs`, which have y, mean and sd, with the CRPS of that normal distribution.
-- 2 Phi(z) - 1 is summed as 2 phi(z) (z + z^3 / 3 + z^5 / 15 + ...); beyond z = 9 it is 1.
SELECT * EXCLUDE (z, density, series),
       CASE WHEN sd = 0 THEN abs(y - mean)
            WHEN sd > 0 THEN abs(y - mean) * 2 * density * series + sd * (2 * density - 1 / sqrt(pi()))
       END AS crps
FROM (
    SELECT *, exp(-z * z / 2) / sqrt(2 * pi()) AS density,
           z * list_reduce(range(301, 1, -2)::DOUBLE[], lambda total, odd: 1 + total * z * z / odd) AS series
    FROM (SELECT *, least(abs(y - mean) / nullif(abs(sd), 0), 9) AS z FROM pairs)
)
