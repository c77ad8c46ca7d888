-- uses: probability_pairs
SELECT model_id, count(*) AS n, avg((p - y) ** 2) AS brier,
       avg((bin_probability - bin_rate) ** 2) AS miscalibration, avg((bin_rate - base_rate) ** 2) AS resolution,
       var_pop(y) AS uncertainty, brier - miscalibration + resolution - uncertainty AS within_bins,
       1 - brier / nullif(uncertainty, 0) AS skill
FROM (
    SELECT *, avg(p) OVER bin AS bin_probability, avg(y) OVER bin AS bin_rate, avg(y) OVER (PARTITION BY model_id) AS base_rate
    FROM probability_pairs
    WINDOW bin AS (PARTITION BY model_id, least(floor(10 * p), 9))
)
GROUP BY model_id
