-- uses: daily_states
SELECT site_id, previous_day AS last_seen, day AS seen_again, (day - previous_day)::INT AS gap_days, usual_gap_days,
       state <> previous_state AS state_changed
FROM daily_states
JOIN (SELECT site_id, median(day - previous_day) AS usual_gap_days FROM daily_states GROUP BY site_id) USING (site_id)
WHERE gap_days > 14 AND gap_days > 4 * usual_gap_days
