-- uses: probability_pairs
WITH duels AS (
    SELECT model_id, horizon, avg((1 + sign(bloom.p - clear.p)) / 2) AS auc
    FROM probability_pairs AS bloom JOIN probability_pairs AS clear USING (model_id, horizon)
    WHERE bloom.y = 1 AND clear.y = 0
    GROUP BY model_id, horizon
)
SELECT model_id, horizon, count(*) FILTER (y = 1) AS n_events, count(*) FILTER (y = 0) AS n_clear, auc
FROM probability_pairs LEFT JOIN duels USING (model_id, horizon)
GROUP BY ALL
