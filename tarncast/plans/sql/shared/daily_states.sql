-- uses: bloom_targets
-- A site's observed days, each beside its neighbours in time.
SELECT *,
       lag(state) OVER in_time AS previous_state,
       lag(day) OVER in_time AS previous_day,
       lead(day) OVER in_time AS next_day
FROM (SELECT site_id, datetime::DATE AS day, max(y) AS state FROM bloom_targets WHERE y IS NOT NULL GROUP BY ALL)
WINDOW in_time AS (PARTITION BY site_id ORDER BY day)
