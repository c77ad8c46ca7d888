-- uses: daily_states(bloom_targets = streamed_labels)
SELECT site_id, day AS datetime, if(state = 1, 'onset', 'clearing') AS transition, previous_day AS previous_date
FROM daily_states
WHERE state <> previous_state
