-- uses: training_table, past_weather
WITH daily AS (
    UNPIVOT (SELECT site_id, datetime, air_temperature, shortwave, longwave, cumul_wind FROM past_weather)
    ON air_temperature, shortwave, longwave, cumul_wind INTO NAME feature VALUE value
), windows AS (
    SELECT window_days, unnest(range(window_days))::INT AS age FROM (VALUES (1), (3), (7), (14), (30)) AS w(window_days)
), means AS (
    SELECT site_id, datetime + age AS datetime, feature, window_days, avg(value) AS value
    FROM daily, windows GROUP BY 1, 2, 3, 4
), screened AS (
    SELECT site_id, feature, window_days, count(*) AS n,
           CASE WHEN min(y) < max(y) AND max(value) - min(value) >= 1e-6 THEN corr(y, value) END AS correlation
    FROM training_table JOIN means USING (site_id, datetime)
    WHERE NOT held_out
    GROUP BY ALL
)
SELECT *, (max(abs(correlation)) OVER (PARTITION BY site_id, feature) - abs(correlation) <= 1e-6) IS TRUE AS best
FROM screened
