-- uses: daily_states
SELECT site_id, year(day)::INT AS year, count(*) AS n_observed, count(*) FILTER (state = 1) AS n_bloom_days,
       count(*) FILTER (state = 1 AND previous_state = 0) AS n_onsets,
       min(day) FILTER (state = 1) AS first_bloom, max(day) FILTER (state = 1) AS last_bloom
FROM daily_states
GROUP BY 1, 2
