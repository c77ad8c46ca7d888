-- uses: probability_pairs
SELECT model_id, least(floor(10 * p), 9)::INT AS prob_bin, count(*) AS n,
       avg(p) AS mean_probability, avg(y) AS event_rate, avg((p - y) ** 2) AS brier
FROM probability_pairs
GROUP BY ALL
