-- uses: probability_pairs
SELECT model_id, threshold_pct,
       count(*) FILTER (p >= threshold_pct / 100 AND y = 1) AS hits,
       count(*) FILTER (p >= threshold_pct / 100 AND y = 0) AS false_alarms,
       count(*) FILTER (p < threshold_pct / 100 AND y = 1) AS misses,
       count(*) FILTER (p < threshold_pct / 100 AND y = 0) AS correct_clears,
       hits / nullif(hits + misses, 0) AS hit_rate, false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_pct FROM probability_pairs)
GROUP BY model_id, threshold_pct
