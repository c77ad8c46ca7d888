-- uses: history_daily_means
WITH measured AS (
    FROM history_daily_means WHERE n_values > 0
), calendar AS (
    SELECT site_id, variable, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 DAY))::DATE AS datetime
    FROM measured GROUP BY site_id, variable
), between_measured AS (
    SELECT c.*, a.prediction AS earlier, b.prediction AS later,
           c.datetime - a.datetime AS days_in, b.datetime - a.datetime AS days_apart
    FROM calendar c
    ASOF JOIN measured a ON a.site_id = c.site_id AND a.variable = c.variable AND c.datetime >= a.datetime
    ASOF JOIN measured b ON b.site_id = c.site_id AND b.variable = c.variable AND c.datetime <= b.datetime
)
SELECT site_id, variable, datetime,
       CASE WHEN days_apart = 0 THEN earlier
            WHEN days_apart <= 4 THEN earlier + (later - earlier) * days_in / days_apart END AS prediction,
       CASE WHEN days_apart = 0 THEN 'measured' WHEN days_apart <= 4 THEN 'filled' ELSE 'missing' END AS status,
       greatest(days_apart - 1, 0)::INT AS gap_days
FROM between_measured
