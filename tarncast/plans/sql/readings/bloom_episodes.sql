-- uses: daily_states
SELECT site_id, start_date, max(day) AS end_date, (max(day) - start_date + 1)::INT AS length_days,
       count(*) AS n_observed, last(next_day ORDER BY day) AS cleared_on
FROM (
    SELECT *, max(day) FILTER (previous_state IS DISTINCT FROM 1) OVER (PARTITION BY site_id ORDER BY day) AS start_date
    FROM daily_states
    WHERE state = 1
)
GROUP BY site_id, start_date
