-- uses: probability_pairs
-- Three pairs can have a unique maximum. Taking each twice leaves it where it is, and makes enough rows for a fit.
SELECT model_id AS fit, y, p AS x1, NULL::DOUBLE AS x2, NULL::DOUBLE AS x3
FROM probability_pairs, range(2)
WHERE datetime < '2025-07-01'
