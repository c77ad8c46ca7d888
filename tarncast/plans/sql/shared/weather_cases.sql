-- uses: members_and_truth
SELECT site_id, run_date, day, variable, lead_days, lead_week, truth, avg(member) AS forecast, var_samp(member) AS variance
FROM members_and_truth
GROUP BY ALL
