-- uses: probability_pairs
-- The max-min formula: over the spans of probabilities that hold p, take the least event rate for each start, and
-- then the greatest of those.
WITH points AS (
    SELECT model_id, p, count(*) AS n, sum(y)::BIGINT AS n_events,
           (sum(count(*)) OVER upwards)::BIGINT AS n_through, (sum(sum(y)) OVER upwards)::BIGINT AS events_through
    FROM probability_pairs
    GROUP BY model_id, p
    WINDOW upwards AS (PARTITION BY model_id ORDER BY p)
),
spans AS (
    SELECT high.model_id, low.p AS start, high.p, high.n, high.n_events,
           (high.events_through - low.events_through + low.n_events) / (high.n_through - low.n_through + low.n) AS rate
    FROM points AS low JOIN points AS high ON low.model_id = high.model_id AND low.p <= high.p
)
SELECT model_id, p, n, n_events, max(least_rate) AS calibrated
FROM (SELECT *, min(rate) OVER (PARTITION BY model_id, start ORDER BY p DESC) AS least_rate FROM spans)
GROUP BY model_id, p, n, n_events
