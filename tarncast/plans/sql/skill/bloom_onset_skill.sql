-- uses: published, daily_states
SELECT model_id, horizon, count(*) AS n, avg(p) AS mean_probability, count(*) FILTER (p >= 0.5) AS n_warned
FROM published AS f JOIN daily_states AS s ON s.site_id = f.site_id AND s.day = f.datetime::DATE
WHERE p IS NOT NULL AND state = 1 AND previous_state = 0
GROUP BY model_id, horizon
